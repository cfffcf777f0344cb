"""CSV options that let everything the library writes round-trip unchanged."""

import uuid

# Quotes are doubled as in RFC 4180, and whitespace is preserved because it is significant in codes.
WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An empty field is null regardless of nullValue. A sentinel that never occurs in the data stops
# Spark from also reading the quoted empty string ("") as null.
READ_OPTIONS = {"escape": '"', "nullValue": uuid.uuid4().hex}
