"""Column expressions: decoding, tokenising, JSON typing and batch keys.

All are built from Spark's own expressions, so they stay inside whole-stage code generation
and work unchanged on streaming DataFrames.
"""

from tidepool.functions.batches import batch_start
from tidepool.functions.payloads import parse_payload, payload_fails
from tidepool.functions.text import space_tokens, utf8_text

__all__ = ["batch_start", "parse_payload", "payload_fails", "space_tokens", "utf8_text"]
