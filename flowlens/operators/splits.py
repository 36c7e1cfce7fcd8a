"""Reproducible splits and samples of exact size.

Rows are ranked by a hash of the seed and their id, so a split is independent of storage order and
partitioning. No rows are sorted or moved: each split's cutoff key is found by counting, and rows
are then assigned by comparing their key with the cutoff.
"""

import math
import random
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from flowlens.functions.sql import quoted
from flowlens.operators.classes import class_sizes
from flowlens.operators.ordering import TOP_K_POSITIONS, top_n_rows, with_positions
from flowlens.runtime import create_local_dataframe, snapshot

TRAIN, VALID, TEST = "train", "valid", "test"

# Default seeds for holdout and stratified splits.
HOLDOUT_SEED, STRATIFIED_SEED = 0, 42

# The initial search range covers this many standard deviations around a key's expected value.
WINDOW_SIGMAS = 6
# Maximum number of key prefixes counted per search range, and across all ranges in one pass.
WINDOW_PREFIXES = 8192
MAX_PREFIXES_PER_PASS = 1_000_000

_KEY_DIGITS = 32
_BEFORE_ALL_KEYS, _AFTER_ALL_KEYS = "", "g"


def shuffle_key(id_column: str, seed: int) -> Column:
    """Return a row's pseudorandom sort key: the MD5 of '<seed>:<id>'."""
    return expr(_shuffle_key_sql(id_column, f"'{seed}'"))


def precomputed_shuffle_key(id_column: str, seed: int) -> Column:
    """Return the shuffle key as a named column to add before materializing a table.

    A split with the same seed reads and drops the column, so later scans avoid rehashing the ids.
    """
    return shuffle_key(id_column, seed).alias(_shuffle_key_column_name(id_column, seed))


def part(rows: DataFrame, *split_names: str) -> DataFrame:
    """Filter to the rows in the named splits."""
    return rows.filter(col("split").isin(*split_names))


def holdout_split(
    rows: DataFrame,
    id_column: str,
    test_size: float = 0.2,
    seed: int | None = HOLDOUT_SEED,
) -> DataFrame:
    """Add `split`: 'test' for a `test_size` fraction of the rows, rounded up, otherwise 'train'."""
    seed = _resolve_seed(seed)
    (is_train,) = build_train_conditions(rows, id_column, [seed], test_size)
    split = when(is_train, TRAIN).otherwise(TEST)
    return rows.withColumn("split", split).drop(
        _shuffle_key_column_name(id_column, seed)
    )


def build_train_conditions(
    rows: DataFrame, id_column: str, seeds: Sequence[int], test_size: float = 0.2
) -> list[Column]:
    """Build one predicate per seed that selects the training rows. All seeds share the scans."""
    n_rows = rows.count()
    n_train = n_rows - _holdout_size(n_rows, test_size)
    keys = [_key(rows, id_column, seed) for seed in seeds]
    group_sizes = dict.fromkeys(range(len(seeds)), n_rows)
    targets = [(seed_index, n_train) for seed_index in group_sizes]
    cutoffs = _find_keys_at_ranks(
        rows.select(posexplode(array(*keys))), group_sizes, targets
    )
    return [key < cutoffs[target] for key, target in zip(keys, targets, strict=True)]


def materialize_holdouts(
    rows: DataFrame, id_column: str, seeds: Sequence[int], test_size: float = 0.2
) -> DataFrame:
    """Materialize `rows` with `_trains`, an array of the flags from `build_train_conditions`.

    One scan hashes the ids and stores the flag for every key clearly above or below its seed's
    cutoff. Only the few keys near the cutoff are recomputed, to find the cutoff and on each read.
    """
    n_rows = rows.count()
    seed_indices = range(len(seeds))
    n_train = n_rows - _holdout_size(n_rows, test_size)
    key_range = _estimate_key_range(n_train, max(n_rows, 1), _prefix_budget(len(seeds)))
    seeds_sql = _texts(seeds)
    keys_sql = (
        f"transform({seeds_sql}, _seed -> {_shuffle_key_sql(id_column, '_seed')})"
    )
    is_train_sql = f"CASE WHEN k < '{key_range.low}' THEN true WHEN k >= '{key_range.high}' THEN false END"
    flagged_df = snapshot(
        rows.withColumn("_trains", expr(f"transform({keys_sql}, k -> {is_train_sql})"))
    )

    count_exprs = (
        [count_if(col("_trains")[i] == flag) for i in seed_indices]
        for flag in (True, False)
    )
    n_below, n_above = flagged_df.select(*map(array, count_exprs)).first()
    unresolved_counts = {i: n_rows - n_below[i] - n_above[i] for i in seed_indices}
    targets = [(i, n_train - n_below[i]) for i in seed_indices]
    if not all(0 <= rank < unresolved_counts[i] for i, rank in targets):
        train_flags = array(*build_train_conditions(rows, id_column, seeds, test_size))
        return snapshot(rows.withColumn("_trains", train_flags))

    key_sql = _shuffle_key_sql(id_column, f"{seeds_sql}[_n]")
    unresolved_keys = expr(
        f"transform(_trains, (_side, _n) -> nvl2(_side, '{_AFTER_ALL_KEYS}', {key_sql}))"
    )
    unresolved_df = flagged_df.filter("exists(_trains, _side -> _side IS NULL)").select(
        posexplode(unresolved_keys)
    )
    cutoffs = _find_keys_at_ranks(unresolved_df, unresolved_counts, targets, key_range)
    resolved_flag_sql = (
        f"coalesce(_side, {key_sql} < {_texts(map(cutoffs.get, targets))}[_n])"
    )
    return flagged_df.withColumn(
        "_trains", expr(f"transform(_trains, (_side, _n) -> {resolved_flag_sql})")
    )


def stratified_split(
    rows: DataFrame,
    id_column: str,
    label: str,
    test_size: float = 0.2,
    seed: int | None = STRATIFIED_SEED,
) -> DataFrame:
    """Like `holdout_split`, but preserve class proportions in both splits, up to rounding."""
    return _assign_stratified_splits(
        rows, id_column, label, {TEST: test_size}, _resolve_seed(seed)
    )


def three_way_split(
    rows: DataFrame,
    id_column: str,
    label: str,
    valid_size: float = 0.15,
    test_size: float = 0.15,
    seed: int | None = STRATIFIED_SEED,
) -> DataFrame:
    """Hold out a stratified 'test' split, then a stratified 'valid' split from the remainder."""
    fractions = {TEST: test_size, VALID: valid_size / (1 - test_size)}
    return _assign_stratified_splits(
        rows, id_column, label, fractions, _resolve_seed(seed)
    )


def sample_exactly(
    rows: DataFrame, id_column: str, n: int, seed: int | None = 0
) -> DataFrame:
    """Sample `n` rows without replacement, or all if there are fewer; `draw` counts from 1."""
    key = shuffle_key(id_column, _resolve_seed(seed))
    keyed_df = rows.withColumn("_key", key)
    if n <= TOP_K_POSITIONS:
        sample_df = top_n_rows(keyed_df, ["_key"], n, "draw")
    else:
        (cutoff,) = _find_keys_at_ranks(
            rows.select(lit(0), key), {0: rows.count()}, [(0, n)]
        ).values()
        sample_df = with_positions(
            keyed_df.filter(col("_key") < cutoff), ["_key"], "draw"
        )
    return sample_df.withColumn("draw", (col("draw") + 1).cast("int")).drop("_key")


def allocate_class_quotas(
    class_counts: Mapping[Hashable, int], n_samples: int
) -> dict[Hashable, int]:
    """Allocate `n_samples` to classes by largest remainder, breaking ties by the smaller label."""
    total = max(1, sum(class_counts.values()))
    quotas = {
        label: count * n_samples // total for label, count in class_counts.items()
    }
    by_remainder = sorted(
        class_counts,
        key=lambda label: (-(class_counts[label] * n_samples % total), label),
    )
    for label in by_remainder[: n_samples - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _assign_stratified_splits(
    rows: DataFrame,
    id_column: str,
    label: str,
    fractions: Mapping[str, float],
    seed: int,
) -> DataFrame:
    """Assign each split in `fractions`, in order, the highest remaining keys of every class."""
    key = _key(rows, id_column, seed)
    class_counts = class_sizes(rows, label)
    remaining, start_ranks = class_counts, {}
    for name, fraction in fractions.items():
        n_rows = sum(remaining.values())
        remaining = start_ranks[name] = allocate_class_quotas(
            remaining, n_rows - _holdout_size(n_rows, fraction)
        )
    targets = (target for ranks in start_ranks.values() for target in ranks.items())
    cutoffs = _find_keys_at_ranks(rows.select(label, key), class_counts, targets)
    split = lit(TRAIN)
    for name, ranks in reversed(start_ranks.items() if class_counts else []):
        class_cutoffs = [cutoffs[target] for target in ranks.items()]
        cutoff = map_from_arrays(lit(list(ranks)), lit(class_cutoffs))[col(label)]
        split = when(key >= cutoff, name).otherwise(split)
    return rows.withColumn("split", split).drop(
        _shuffle_key_column_name(id_column, seed)
    )


def _key(rows: DataFrame, id_column: str, seed: int) -> Column:
    name = _shuffle_key_column_name(id_column, seed)
    return col(quoted(name)) if name in rows.columns else shuffle_key(id_column, seed)


def _shuffle_key_sql(id_column: str, seed: str) -> str:
    return f"md5(concat({seed}, ':', string({quoted(id_column)})))"


def _texts(values: Iterable[int | str]) -> str:
    """Format seeds or keys as a SQL array of string literals."""
    return "array({})".format(", ".join(f"'{value}'" for value in values))


def _shuffle_key_column_name(id_column: str, seed: int) -> str:
    return f"_key_{seed}_{id_column}"


class _KeyRange(NamedTuple):
    """The key range [`low`, `high`), with keys counted by prefixes of length `digits`."""

    low: str
    high: str
    digits: int


def _find_keys_at_ranks(
    keys: DataFrame,
    group_sizes: Mapping[Hashable, int],
    targets: Iterable[tuple[Hashable, int]],
    initial_range: _KeyRange | None = None,
) -> dict[tuple[Hashable, int], str]:
    """Find the key at each `(group, rank)` in a DataFrame of groups and keys.

    Hash keys are uniform, so a key can be estimated closely from its rank. Each pass counts the
    keys below the search range and the prefixes inside it, and the next pass narrows to one prefix.
    Two passes over the id column are enough for a trillion rows. For non-uniform keys, pass
    `initial_range`. Ranks past the end of a group map to `_AFTER_ALL_KEYS`.
    """
    keys_by_target = dict.fromkeys(targets, _AFTER_ALL_KEYS)
    max_prefixes = _prefix_budget(len(keys_by_target))
    digits_per_pass = int(math.log2(max_prefixes)) // 4
    valid_targets = [
        (group, rank) for group, rank in keys_by_target if rank < group_sizes[group]
    ]
    key_ranges = {
        (g, rank): initial_range
        or _estimate_key_range(rank, group_sizes[g], max_prefixes)
        for g, rank in valid_targets
    }
    while key_ranges:
        prefix_counts = _count_key_prefixes(keys, key_ranges)
        for target in list(key_ranges):
            prefixes, n_keys = zip(*sorted(prefix_counts[target]), strict=True)
            prefix_index = bisect_right(list(accumulate(n_keys)), target[1])
            prefix = prefixes[prefix_index]
            if len(prefix) == _KEY_DIGITS:
                keys_by_target[target] = prefix
                del key_ranges[target]
            elif prefix in (_BEFORE_ALL_KEYS, _AFTER_ALL_KEYS):
                key_ranges[target] = _KeyRange(
                    _BEFORE_ALL_KEYS, _AFTER_ALL_KEYS, digits_per_pass
                )
            else:
                digits = (
                    len(prefix) + digits_per_pass
                    if n_keys[prefix_index] > max_prefixes
                    else _KEY_DIGITS
                )
                key_ranges[target] = _KeyRange(prefix, prefix + _AFTER_ALL_KEYS, digits)
    return keys_by_target


def _prefix_budget(n_ranges: int) -> int:
    return max(16, min(WINDOW_PREFIXES, MAX_PREFIXES_PER_PASS // max(1, n_ranges)))


def _estimate_key_range(rank: int, n_keys: int, max_prefixes: int) -> _KeyRange:
    radius = WINDOW_SIGMAS * 0.5 / math.sqrt(n_keys) + 1 / n_keys
    use_full_keys = 2 * radius * n_keys <= max_prefixes
    digits = (
        _KEY_DIGITS
        if use_full_keys
        else max(1, int(math.log(max_prefixes / (2 * radius), 16)))
    )
    low = math.floor(max(0, rank / n_keys - radius) * 16**digits)
    high = math.ceil((rank / n_keys + radius) * 16**digits)
    high_key = f"{high:0{digits}x}" if high < 16**digits else _AFTER_ALL_KEYS
    return _KeyRange(f"{low:0{digits}x}", high_key, digits)


def _count_key_prefixes(
    keys: DataFrame, key_ranges: Mapping[tuple[Hashable, int], _KeyRange]
) -> dict[tuple[Hashable, int], list[tuple[str, int]]]:
    """Count keys by prefix, broadcasting the few ranges (one per seed, or per class and split)."""
    schema = (
        f"group {keys.dtypes[0][1]}, rank bigint, low string, high string, digits int"
    )
    ranges_df = create_local_dataframe(
        keys.sparkSession,
        (target + key_range for target, key_range in key_ranges.items()),
        schema,
    )
    prefix_sql = f"""CASE WHEN key < low THEN '{_BEFORE_ALL_KEYS}'
        WHEN key >= high THEN '{_AFTER_ALL_KEYS}' ELSE left(key, digits) END"""
    joined_df = keys.toDF("group", "key").join(broadcast(ranges_df), "group")
    counts_table = (
        joined_df.groupBy("group", "rank", expr(prefix_sql)).count().toArrow()
    )
    prefix_counts = defaultdict(list)
    for group, rank, prefix, n in zip(*counts_table.to_pydict().values(), strict=True):
        prefix_counts[group, rank].append((prefix, n))
    return prefix_counts


def _holdout_size(n_rows: int, fraction: float) -> int:
    if not 0 < fraction < 1:
        raise ValueError(f"a held-out share must lie between 0 and 1, not {fraction}")
    return math.ceil(fraction * n_rows)


def _resolve_seed(seed: int | None) -> int:
    """Return `seed`, or generate one on the driver if None so retried tasks see the same split."""
    return random.randrange(2**31) if seed is None else seed
