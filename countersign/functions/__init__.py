"""Column expressions shared by the operators; all run inside the JVM."""

from countersign.functions.columns import (
    as_text, client_label, delivery_status, split_draw, utc_day, window_start,
)
