"""Typing JSON payloads.

A payload must be one JSON object; white space around it is ignored, single-quoted strings
are allowed and field names are matched case-sensitively.  Missing or null fields give null
and extra fields are ignored.  A field of the wrong type (a string or a fraction where an
integer belongs, an integer beyond 32 bits), malformed text, and anything that is not an
object (arrays, ``null``, bare values, blank text) make the whole record invalid: all its
fields become null.  A string field accepts any JSON value, kept as its compact JSON text.

Spark's ``from_json`` keeps the well-typed fields of a partly bad record, and stops reading
after the first object.  So the text is parsed as the middle one of a list of three, between two
marks that hold a checksum of the text.  Text after the object adds to the list, breaks it or
closes it early; whatever it puts in place of the marks cannot hold the checksum of a text that
it is part of itself.  A corrupt-record column, which Spark fills whenever any field fails, makes
the whole record null.  The options map is never empty, which also stops the optimizer from
pruning the parse down to the fields a query reads (a pruned parse would not see type errors in
the other fields).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
PAYLOADS, MARK = "__payloads", "__mark"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _mark(text) -> Column:
    return F.sha2(_col(text), 256)


def raw_parse(text, schema: T.StructType, mark: Column) -> Column:
    """The text read as an object of ``schema`` between two marks, with what tells if it was."""
    listed = T.StructType([
        T.StructField(PAYLOADS, T.ArrayType(T.StructType([*schema.fields, T.StructField(MARK, T.StringType())]))),
        T.StructField(CORRUPT, T.StringType()),
    ])
    end = F.concat(F.lit(f'{{"{MARK}":"'), mark, F.lit('"}'))
    return F.from_json(
        F.concat(F.lit(f'{{"{PAYLOADS}":['), end, F.lit(","), _col(text), F.lit(","), end, F.lit("]}")),
        listed,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "false"},
    )


def _record(parsed: Column) -> Column:
    return F.get(parsed[PAYLOADS], 1)


def _ok(parsed: Column, mark: Column) -> Column:
    marked = [F.get(parsed[PAYLOADS], at)[MARK] == mark for at in (0, 2)]
    whole = parsed[CORRUPT].isNull() & (F.size(parsed[PAYLOADS]) == 3) & marked[0] & marked[1]
    return F.coalesce(whole & _record(parsed).isNotNull(), F.lit(False))


def _fields(parsed: Column, schema: T.StructType) -> Column:
    return F.struct(*[_record(parsed)[f.name].alias(f.name) for f in schema.fields])


def parse_payload(text, schema: T.StructType, whole_record: bool = True) -> Column:
    """Parse JSON text into a struct of ``schema``.

    With ``whole_record`` (the default) an invalid record gives a null struct, so every field
    is null.  Without it, the fields that did parse are kept, which is plain Spark behaviour.
    Flatten the result with ``select("data.*")``.
    """
    parsed = raw_parse(text, schema, _mark(text))
    if whole_record:
        return F.when(_ok(parsed, _mark(text)), _fields(parsed, schema))
    return F.when(_record(parsed).isNotNull(), _fields(parsed, schema))


def payload_fails(text, schema: T.StructType) -> Column:
    """True when the text is null or does not parse as a valid record of ``schema``."""
    return _col(text).isNull() | ~_ok(raw_parse(text, schema, _mark(text)), _mark(text))


def with_payload(
    df: DataFrame,
    text,
    schema: T.StructType,
    keep: list[str] | None = None,
    valid_col: str | None = None,
    whole_record: bool = True,
) -> DataFrame:
    """Parse ``text`` once and return ``keep`` columns followed by the flattened fields.

    The parse is projected into its own column first, so the JSON is read once per record
    however many fields are taken from it.  ``valid_col`` adds a flag that is true when the
    text is not null and parses as a valid record.
    """
    keep = list(keep or [])
    marked = df.select(*keep, _col(text).alias("__payload"), _mark(text).alias(MARK))
    staged = marked.select(*keep, raw_parse("__payload", schema, F.col(MARK)).alias("__parsed"), MARK)
    ok = _ok(F.col("__parsed"), F.col(MARK))
    keep_if = ok if whole_record else _record(F.col("__parsed")).isNotNull()
    cols = [F.col(c) for c in keep]
    if valid_col:
        cols.append(ok.alias(valid_col))
    cols += [F.when(keep_if, _record(F.col("__parsed"))[f.name]).alias(f.name) for f in schema.fields]
    return staged.select(*cols)
