"""Column expressions built only from Spark's built-in functions.

Each function takes and returns ``Column`` objects, so it runs inside
whole-stage code generation and works the same in batch and streaming plans.
"""

from thermowire.functions.binary import (
    be_bytes_to_int,
    be_bytes_to_long,
    int_to_be_bytes,
    long_to_be_bytes,
)
from thermowire.functions.envelope import envelope_json
from thermowire.functions.keys import row_key
from thermowire.functions.text import utf8_text
from thermowire.functions.timefmt import (
    EPOCH_MAX,
    EPOCH_MIN,
    day_of,
    epoch_in_range,
    epoch_to_ntz,
    hour_start,
    time_text,
    time_text_to_epoch,
    wall_clock_seconds,
)

__all__ = [
    "EPOCH_MAX",
    "EPOCH_MIN",
    "be_bytes_to_int",
    "be_bytes_to_long",
    "day_of",
    "envelope_json",
    "epoch_in_range",
    "epoch_to_ntz",
    "hour_start",
    "int_to_be_bytes",
    "long_to_be_bytes",
    "row_key",
    "time_text",
    "time_text_to_epoch",
    "utf8_text",
    "wall_clock_seconds",
]
