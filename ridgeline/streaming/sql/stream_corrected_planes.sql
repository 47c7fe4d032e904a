SELECT
    *,
    CASE WHEN raw_pitch < 30 THEN 30 WHEN raw_pitch > 45 THEN 45 ELSE raw_pitch END AS pitch,
    CASE
        WHEN raw_azimuth < 90 THEN 90 WHEN raw_azimuth > 270 THEN 270 ELSE raw_azimuth
    END AS azimuth,
    (pitch != raw_pitch OR azimuth != raw_azimuth) IS TRUE AS corrected
FROM (
    SELECT
        doc_key AS delivery_id, building_no, plane_no, plane_id, material,
        pitch AS raw_pitch, azimuth AS raw_azimuth
    FROM feed_planes
)
