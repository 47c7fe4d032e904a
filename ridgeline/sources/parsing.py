"""Parse site files into typed documents and validate them.

Content is parsed into a variant in the JVM and then cast to the document schema. The cast applies
per field, so a value of the wrong type nulls only that field. Files that a variant cannot represent
losslessly, or whose undeclared fields are needed, fall back to the Python parser in `exact`. Both
paths produce the same schema and share the same validation rules.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructType,
    VariantType,
)

from ridgeline.functions.lists import bind_once
from ridgeline.functions.values import SUPPORTED_VERSIONS, is_supported
from ridgeline.operators.columns import evaluate_once, quoted
from ridgeline.runtime.session import ALLOW_DUPLICATE_KEYS
from ridgeline.schema import (
    BUILDINGS,
    DOCUMENT_SCHEMA,
    PLANES,
    resolve_part_path,
    struct_of,
    type_at,
)
from ridgeline.sources import exact

MALFORMED = "malformed_json"

# Fields needed for validation. An empty struct checks that an object exists without reading it.
_VALIDATION_SCHEMA = struct_of(
    version=StringType(),
    siteModel=struct_of(
        buildings=ArrayType(
            struct_of(polygon=StructType(), mountingPlanes=ArrayType(StructType()))
        )
    ),
)

# Shorter files cannot exceed any of Spark's parser limits, the lowest of which is number length.
_MAX_SAFE_LENGTH = 1000
# A variant stores integers of more than 38 digits as floating point.
_OVERLONG_NUMBER = r"\d{39}"
_SCALAR_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\w.+-]{1,38}+'


class InvalidDocumentError(Exception):
    """Raised when a run in strict mode encounters invalid files."""

    def __init__(self, invalid_files: int, file_name: str, reason: str, detail: str):
        super().__init__(
            f"{invalid_files} invalid file(s), such as {file_name}: {reason} ({detail})"
        )
        self.invalid_files = invalid_files
        self.file_name = file_name
        self.reason = reason


def parse_json(files: DataFrame, skip: str = "false") -> DataFrame:
    """Add a `json` variant column, which is null unless Spark parses `content` as one JSON object.

    Enables the session setting that allows duplicate keys, which keep their last value. Files
    matching the SQL predicate `skip` are not parsed.
    """
    files.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS, "true")
    # Spark's parsers ignore anything after the first value, so parse "[<content>,<its hash>]".
    # The hash is the second element only if the content was exactly one value.
    wrapped = f"if({skip}, NULL, try_parse_json(concat('[', content, ',', xxhash64(content), ']')))"
    single_object = """
        CASE WHEN try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64(content)
            AND try_variant_get(_sealed, '$[0]', 'struct<>') IS NOT NULL
            AND is_valid_utf8(content)
        THEN try_variant_get(_sealed, '$[0]') END
    """
    df = evaluate_once(files, _sealed=expr(wrapped))
    return evaluate_once(df, json=expr(single_object)).drop("_sealed")


def may_exceed_limits() -> Column:
    """Flag files that `parse_json` left null but that may be valid JSON beyond Spark's limits."""
    return expr(f"json IS NULL AND octet_length(content) > {_MAX_SAFE_LENGTH}")


def parse_documents(
    files: DataFrame,
    schema: StructType = DOCUMENT_SCHEMA,
    versions: Sequence[str] = SUPPORTED_VERSIONS,
    amend: Callable[[dict], None] | None = None,
) -> DataFrame:
    """Add each file's document fields and the `reason` and `detail` of its first validation error.

    A narrower schema is cheaper to parse. `amend` is called on each document that has an undeclared
    key, as parsed by `exact`, and may populate fields that `schema` adds to the document schema.
    """
    # Read numbers as strings first, because a direct cast would turn `true` into 1.
    string_schema = _replace_types(schema, {DoubleType(): StringType()})
    skip_variant = col("content").rlike(_OVERLONG_NUMBER) if len(schema) else lit(False)
    if amend:
        skip_variant = ~col("content").rlike(
            rf"\A\s*+{_build_known_keys_pattern(DOCUMENT_SCHEMA)}"
        )
    df = parse_json(evaluate_once(files, _unusual=skip_variant), skip="_unusual")
    needs_fallback = col("_unusual") | may_exceed_limits()
    df = df.withColumn("_exact", _parse_lossless(needs_fallback, string_schema, amend))

    df = evaluate_once(
        df, _checked=coalesce("_exact.checked", _cast_variant(_VALIDATION_SCHEMA))
    )
    df = df.withColumn("_defect", _first_validation_error(versions))
    document = coalesce("_exact.document", _cast_variant(string_schema)).try_cast(
        schema
    )
    df = evaluate_once(df, _document=document)
    return df.selectExpr(*map(quoted, files.columns), "_defect.*", "_document.*")


def validate(
    files: DataFrame, versions: Sequence[str] = SUPPORTED_VERSIONS
) -> DataFrame:
    """Add `reason` and `detail` columns, reading only the fields needed for validation."""
    return parse_documents(files, StructType(), versions)


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the files that passed validation."""
    return validated_df.filter(col("reason").isNull()).drop("reason", "detail")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their raw content for reprocessing."""
    invalid_df = validated_df.filter(col("reason").isNotNull())
    return invalid_df.select("file_name", "landed_at", "reason", "detail", "content")


def require_valid(validated_df: DataFrame) -> None:
    """Raise InvalidDocumentError if any file is invalid, reporting the first by file name."""
    min_error = F.min(struct("file_name", "reason", "detail"))
    invalid_count, first_error = (
        rejected(validated_df).agg(count("*"), min_error).first()
    )
    if invalid_count:
        raise InvalidDocumentError(invalid_count, *first_error)


def _first_validation_error(versions: Sequence[str]) -> Column:
    def build_error(reason: str, message: str, value: str = "NULL") -> Column:
        detail = f"format_string('{message}', {value})"
        return expr(f"struct('{reason}' AS reason, {detail} AS detail)")

    has_planes = f"exists(_checked.{PLANES}, own -> array_size(own) > 0) <=> true"
    polygons = f"_checked.{BUILDINGS}.polygon"
    null_polygon_pos = (
        f"array_position(transform({polygons}, own -> own IS NULL), true)"
    )
    return (
        when(
            isnull("_checked"),
            build_error(
                MALFORMED, "%d bytes, not one JSON object", "octet_length(content)"
            ),
        )
        .when(
            ~is_supported(col("_checked.version"), versions),
            build_error(
                "unsupported_version", "version is %s", "quote(_checked.version)"
            ),
        )
        .when(
            ~expr(has_planes),
            build_error("no_mounting_planes", "no building has a mounting plane"),
        )
        .when(
            expr(null_polygon_pos) > 0,
            build_error(
                "missing_building_polygon",
                "building %d has no polygon",
                null_polygon_pos,
            ),
        )
    )


def _cast_variant(schema: StructType) -> Column:
    """Cast `json` to `schema`, whose scalar fields must be strings except `isPrimaryBuilding`."""
    document = col("json").try_cast(
        _replace_types(schema, {BooleanType(): VariantType()})
    )
    if type_at(schema, resolve_part_path("is_primary_building")) is None:
        return document

    def cast_flag(building: Column) -> Column:
        # A direct cast would also coerce strings such as "yes" or "0" to booleans.
        flag_json = to_json(building["isPrimaryBuilding"])
        is_primary = when(flag_json.isin("true", "false"), flag_json.cast("boolean"))
        return building.withField("isPrimaryBuilding", is_primary)

    def cast_building_flags(doc: Column) -> Column:
        return doc.withField(
            BUILDINGS, transform(doc["siteModel"]["buildings"], cast_flag)
        )

    return bind_once(document, cast_building_flags)


def _parse_lossless(
    condition: Column, schema: StructType, amend: Callable[[dict], None] | None
) -> Column:
    """Parse files matching `condition` into a struct of `checked` and `document`.

    This is the lossless counterpart of `_cast_variant`, which handles the remaining files.
    """
    to_validation_struct = _make_type_converter(_VALIDATION_SCHEMA)
    to_document_struct = _make_type_converter(schema)

    def convert_document(document: dict) -> dict:
        if amend:
            amend(document)
        return {
            "checked": to_validation_struct(document),
            "document": to_document_struct(document),
        }

    return_type = struct_of(checked=_VALIDATION_SCHEMA, document=schema)
    return exact.map_json_objects(
        when(condition, col("content")), convert_document, return_type
    )


def _make_type_converter(data_type: DataType) -> Callable[[object], object]:
    """Build a function that converts a parsed value to `data_type`, or None on a type mismatch."""
    if isinstance(data_type, StringType):
        return _cast_to_string
    if isinstance(data_type, StructType):
        fields = [
            (field.name, _make_type_converter(field.dataType)) for field in data_type
        ]
        return lambda value: (
            {key: convert(value.get(key)) for key, convert in fields}
            if type(value) is dict
            else None
        )
    if isinstance(data_type, ArrayType):
        convert_element = _make_type_converter(data_type.elementType)
        return lambda value: (
            list(map(convert_element, value)) if type(value) is list else None
        )
    expected_type = bool if isinstance(data_type, BooleanType) else dict
    return lambda value: value if type(value) is expected_type else None


def _cast_to_string(value: object) -> str | None:
    """Convert a declared field to a string, dropping trailing decimal zeros like a variant cast."""
    if (
        type(value) is exact.RawToken
        and value[-1] == "0"
        and value.partition(".")[2].isdigit()
    ):
        return value.rstrip("0").removesuffix(".")
    return exact.as_text(value)


def _replace_types(
    data_type: DataType, type_map: Mapping[DataType, DataType]
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_types(data_type.elementType, type_map))
    if isinstance(data_type, StructType):
        return struct_of(
            **{
                field.name: _replace_types(field.dataType, type_map)
                for field in data_type
            }
        )
    return type_map.get(data_type, data_type)


def _build_known_keys_pattern(data_type: DataType) -> str:
    """Build a regex that matches valid JSON only if it has no undeclared keys or overlong numbers.

    `schema_of_variant` could detect the same, but overflows the JVM stack on deeply nested values.
    """
    if isinstance(data_type, ArrayType):
        (start, end), parts = "[]", [_build_known_keys_pattern(data_type.elementType)]
    elif isinstance(data_type, StructType):
        start, end = "{}"
        parts = [
            rf'"{f.name}"\s*+:\s*+{_build_known_keys_pattern(f.dataType)}'
            for f in data_type
        ]
    else:
        return f"(?>{_SCALAR_PATTERN})"
    return (
        rf"(?>\{start}\s*+(?:(?>{'|'.join(parts)})[\s,]*+)*+\{end}|{_SCALAR_PATTERN})"
    )
