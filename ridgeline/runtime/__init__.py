"""The session, its settings, and the shared folder that jobs work in."""
