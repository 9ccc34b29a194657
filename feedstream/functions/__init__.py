"""Column functions: text flattening, keyword matching, payload encoding and decoding."""

from feedstream.functions.records import (
    JSON_WRITE_OPTIONS,
    decode_records,
    encode_json,
    parse_records,
    with_parsed_payload,
    to_json_record,
)
from feedstream.functions.text import (
    decode_text,
    encode_text,
    flatten_newlines,
    keyword_column_matches,
    keyword_matches,
    message_key,
    only_spaces,
)

__all__ = [
    "JSON_WRITE_OPTIONS",
    "decode_records",
    "decode_text",
    "encode_json",
    "encode_text",
    "flatten_newlines",
    "keyword_column_matches",
    "keyword_matches",
    "message_key",
    "only_spaces",
    "parse_records",
    "with_parsed_payload",
    "to_json_record",
]
