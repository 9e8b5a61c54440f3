"""DataFrame -> DataFrame building blocks."""

from rowforge.operators.aggregates import (
    approx_distinct_per_group,
    approx_quantiles,
    conditional_ratio,
    count_by_month,
    count_distinct_both,
    distinct_values,
    duplicate_keys,
    first_seen,
    group_average,
    group_total_above,
    row_count,
    with_group_count,
)
from rowforge.operators.cleaning import (
    clean_columns,
    normalize_columns,
    normalized_names,
    temporal_columns,
    temporal_parse_failures,
    type_temporal,
)
from rowforge.operators.dedup import (
    ascending_nulls_last,
    distinct_by_key,
    keep_first,
    keep_last,
    replicate_rows,
    surplus_rows,
)
from rowforge.operators.hierarchy import chain_depth
from rowforge.operators.keys import join_back, semi_join
from rowforge.operators.ordered import consecutive_values, with_group_positions, with_positions, with_previous
from rowforge.operators.ranking import (
    dense_ranked,
    distinct_value_ranks,
    first_and_last,
    median_rows,
    nth_highest,
    nth_largest_value,
    nth_row,
    second_highest_value,
    top_k,
    top_per_group,
)
from rowforge.operators.relations import (
    above_group_average,
    exceeds_parent,
    referenced_parents,
    returned_after,
    rise_over_previous_day,
    rows_at_group_min,
)
from rowforge.operators.sequences import daily_running_total, running_total, with_first_seen, with_group_total

__all__ = [name for name in dir() if not name.startswith("_")]
