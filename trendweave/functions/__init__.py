"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from trendweave.functions.numeric import (
    coerce_numeric,
    pct_of_peak,
    round_half_even,
    safe_div,
)
from trendweave.functions.text import (
    classify_text,
    contains_any,
    contains_any_ci,
    contains_any_ci_ai,
    merge_labels,
    replace_slashes,
)
from trendweave.functions.calendar import calendar_columns, month_start
