"""Scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000.0

# A usable answer key: decimal digits, '_q', then a question 1..18 without a
# leading zero, and nothing else (\z also refuses a trailing line break).
LABEL_KEY_PATTERN = r"^([0-9]+)_q([1-9]|1[0-8])\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_hours(c: Column | str) -> Column:
    """Milliseconds to hours."""
    return col_of(c) / F.lit(MS_PER_HOUR)


def hours_rounded(ms: Column | str, digits: int = 5) -> Column:
    """Milliseconds to hours, rounded half-up to ``digits`` decimals."""
    return F.round(ms_to_hours(ms), digits)


def clamp_negative(c: Column | str) -> Column:
    """Negative values become 0; null stays null (``greatest`` would give 0)."""
    c = col_of(c)
    return F.when(c < 0, F.lit(0)).otherwise(c)


def reciprocal(c: Column | str, numerator: float = 1.0) -> Column:
    """``numerator / x``; null when x is 0 or null, without failing under ANSI mode."""
    return F.try_divide(F.lit(numerator), col_of(c).cast("double"))


def parse_label_key(key: Column | str) -> tuple[Column, Column]:
    """(session_id bigint, question int) of a usable answer key, else (null, null).

    The id is cast from its digits straight to bigint, never through double,
    where neighbouring 17-digit ids would collide.
    """
    key = col_of(key)
    usable = key.rlike(LABEL_KEY_PATTERN)
    session = F.regexp_extract(key, LABEL_KEY_PATTERN, 1).try_cast("bigint")
    question = F.regexp_extract(key, LABEL_KEY_PATTERN, 2).try_cast("int")
    ok = usable & session.isNotNull()
    return (F.when(ok, session), F.when(ok, question))


def hash_bucket(key: Column | str, seed: int = 1, buckets: int = 10_000) -> Column:
    """Stable bucket of a key: first 8 hex digits of md5('<seed>:<key>') mod ``buckets``.

    It depends only on the key, so a sample or split built on it does not move
    with row order or partitioning, and a larger fraction gives a superset.
    """
    text = F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (h % F.lit(buckets)).cast("int")


def classify_script(
    flags: dict[str, Column], markers: tuple[tuple[str, str], ...], default: str
) -> Column:
    """First label, in priority order, whose marker flag is true; else ``default``.

    ``flags`` maps each marker text to a boolean column (typically a
    ``bool_or`` of exact text matches over a session's rows).
    """
    out = None
    for text, label in markers:
        cond = F.coalesce(flags[text], F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def to_label_set(flags: list[tuple[int, Column]]) -> Column:
    """Ascending ``array<double>`` of the positions whose flag is true; null is absent."""
    return F.array_compact(
        F.array(*[F.when(f, F.lit(float(pos))) for pos, f in sorted(flags)])
    ).cast("array<double>")


def vector_element(c: Column | str, i: int) -> Column:
    """Slot ``i`` of an ML vector as a double."""
    return vector_to_array(col_of(c))[i]


def row_digest(df: DataFrame) -> Column:
    """32-byte SHA-256 of a row's values, null-aware (a null field is left out of the JSON).

    Identical rows get identical digests (float zeros are normalised, as
    grouping does), and a collision between different rows has odds around
    2^-128, so grouping by the digest counts repeated rows exactly while
    shuffling 32 bytes instead of the whole row.
    """
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        fields.append(c.alias(f.name))
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def safe_ratio(num: Column, den: Column, when_zero: float = 0.0) -> Column:
    """``num / den`` as double, ``when_zero`` on a zero or null denominator."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(when_zero))
