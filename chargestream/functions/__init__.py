"""Column functions: JSON field access, Java string hash, time text, strict integers, keys."""

from chargestream.functions.jsontext import (
    DEFAULT_ROUTES,
    field,
    has_field,
    is_object,
    parse_object,
    route,
)
from chargestream.functions.javahash import java_string_hash, masked_java_hash
from chargestream.functions.numtext import strict_int, strict_long
from chargestream.functions.timetext import (
    day_text,
    days_between,
    epoch_deciseconds,
    first_token,
    is_event_time,
    text_date,
    utc_date,
    utc_epoch_seconds,
    utc_timestamp,
)
from chargestream.functions.keys import (
    charge_key,
    salted_row_key,
    user_key,
    user_part,
)

__all__ = [
    "DEFAULT_ROUTES",
    "charge_key",
    "day_text",
    "days_between",
    "epoch_deciseconds",
    "field",
    "first_token",
    "has_field",
    "is_event_time",
    "is_object",
    "java_string_hash",
    "masked_java_hash",
    "parse_object",
    "route",
    "salted_row_key",
    "strict_int",
    "strict_long",
    "text_date",
    "utc_date",
    "user_key",
    "user_part",
    "utc_epoch_seconds",
    "utc_timestamp",
]
