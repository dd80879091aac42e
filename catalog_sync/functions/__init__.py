"""Column transforms over whole tables (trimming, keys, slices, recoding)."""

from catalog_sync.functions.columns import (
    add_amounts,
    age_in_days,
    clamp_validity,
    classify,
    concat_key,
    digits_as_long,
    earlier_of,
    fill_defaults,
    format_timestamp,
    later_of,
    recode,
    rtrim_null,
    slice_text,
    title_case,
    trim_columns,
    trim_null,
)
