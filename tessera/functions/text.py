"""Column expressions for comma-separated vectors and worker log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer with an optional sign.
INT_ITEM = r"^[+-]?[0-9]+\z"
# A decimal number: digits with an optional fraction, or a bare fraction, and an
# optional exponent.
NUMBER_ITEM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# ISO time as the workers print it: seconds, optionally a dot and six digits.
ISO_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{6})?"
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# An evaluation line and a prediction line, matched in full.
EVAL_LINE = (
    r"^(" + ISO_TIME + r") step: ([0-9]+) accuracy: (" + _NUMBER + r"), Label: ([0-9]+), Prediction: ([0-9]+)\z"
)
PREDICTION_LINE = r"^(" + ISO_TIME + r") Label: ([0-9]+), Prediction: ([0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column) -> Column:
    """Remove white space (spaces, tabs, CR, LF) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def csv_items(text: Column | str) -> Column:
    """Comma-separated items with surrounding white space removed; trailing empty
    items are kept, so ``"1,2,"`` gives three items."""
    return F.transform(F.split(_col(text), ",", -1), strip_ws)


def all_match(items: Column, pattern: str) -> Column:
    return F.forall(items, lambda x: x.rlike(pattern))


def parse_int_items(text: Column | str) -> Column:
    """Strict integer vector: null unless every item is a decimal integer that fits
    an int.  An empty text, an empty item or ``1.0`` gives null."""
    items = csv_items(text)
    ints = F.transform(items, lambda x: x.try_cast("int"))
    ok = all_match(items, INT_ITEM) & F.forall(ints, lambda x: x.isNotNull())
    return F.when(ok, ints)


def parse_number_items(text: Column | str) -> Column:
    """Vector of doubles: null unless every item is a decimal number.  An empty text
    gives null (one empty item)."""
    items = csv_items(text)
    return F.when(all_match(items, NUMBER_ITEM), F.transform(items, lambda x: x.cast("double")))


def parse_vector_lenient(text: Column | str) -> Column:
    """Vector of doubles where an empty text is an empty vector."""
    t = _col(text)
    return F.when(t == "", F.array().cast("array<double>")).otherwise(parse_number_items(t))


def join_ints(vec: Column | str) -> Column:
    """Decimal integers joined by commas, no spaces."""
    return F.array_join(F.transform(_col(vec), lambda x: x.cast("string")), ",")


def join_one_hot(vec: Column | str) -> Column:
    """A 0/1 vector written as ``0.0`` / ``1.0`` joined by commas."""
    return F.array_join(
        F.transform(_col(vec), lambda x: F.when(x == 1, F.lit("1.0")).otherwise(F.lit("0.0"))), ","
    )


def parse_iso_utc(text: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]`` read as UTC, to the microsecond; null when the
    fields do not form a real time."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))


def format_iso_utc(ts: Column | str) -> Column:
    """UTC time as ``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` unless the fraction is 0.

    Counted from the epoch, since local time skips an hour where clocks change.
    """
    seconds = F.unix_seconds(_col(ts))
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string")
    second = F.pmod(seconds, F.lit(86400))
    clock = [F.floor(second / 3600), F.floor(second / 60) % 60, second % 60]
    base = F.format_string("%sT%02d:%02d:%02d", day, *clock)
    frac = F.pmod(F.unix_micros(_col(ts)), F.lit(1_000_000))
    text = F.when(frac == 0, base).otherwise(F.format_string("%s.%06d", base, frac))
    return F.when(_col(ts).isNotNull(), text)


def prediction_line(ts: Column | str, label: Column | str, prediction: Column | str) -> Column:
    """``<ISO time> Label: <label>, Prediction: <prediction>``."""
    return F.format_string("%s Label: %d, Prediction: %d", format_iso_utc(ts), _col(label), _col(prediction))
