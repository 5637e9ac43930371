"""Build a table's full exploratory profile as a long-format metrics table.

Each row holds one ``metric`` and its ``value`` for a ``section`` and ``column_name``. The ``label`` identifies
the value, word, bin, pattern or second column it refers to. Timestamps are in epoch microseconds.

Single-column metrics are derived from value counts. The source table is rescanned only for multi-column
metrics: duplicates, missing-value patterns and associations.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    rint,
    size,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from tillhouse.analytics import profile
from tillhouse.analytics.features import with_features
from tillhouse.operators.association import cramers_v
from tillhouse.operators.frames import create_local_df, alias_columns, union_all
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.series import evenly_spaced
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import read_mart
from tillhouse.sources.storage import checkpointed
from tillhouse.sources.tables import Warehouse

HISTOGRAM_BINS = 50
DECILES = tuple(range(10, 100, 10))
PERCENTILES = tuple(sorted((5, 25, 75, 95, *DECILES)))

CHARACTER_CLASSES = {
    "n_letters": r"\p{L}",
    "n_digits": r"\p{N}",
    "n_spaces": r"\p{Z}",
    "n_punctuation": r"\p{P}",
    "n_symbols": r"\p{S}",
    "n_control": r"\p{Cc}",
    "n_non_ascii": r"\P{ASCII}",
}

# Each rule is (section, metrics, min, max). It fires when a metric's absolute value is within the bounds.
ALERT_RULES = {
    "duplicate_rows": ("table", "n_duplicate_rows", 1, math.inf),
    "constant": ("column", "n_distinct", 1, 1),
    "unique": ("column", "distinct_share", 1, 1),
    "missing": ("column", "null_share", 0.01, 1),
    "zeros": ("column", "zero_share", 0.01, 1),
    "high_cardinality": ("text", "n_distinct", 51, math.inf),
    "skewed": ("distribution", "skewness", 20, math.inf),
    "imbalanced": ("top_value", "share", 0.9, 1),
    "high_association": ("association", "cramers_v cramers_v_by_decile", 0.5, math.inf),
    "high_correlation": ("association", "pearson_r", 0.5, math.inf),
}

# Column name -> percent -> percentile value.
Percentiles = dict[str, dict[int, float]]


def _unpivot_metrics(
    df: DataFrame,
    section: str,
    metrics: Mapping[str, Column],
    label: Column | None = None,
) -> DataFrame:
    """Unpivot per-``column_name`` or table-level metrics into one report row per non-null metric."""
    column_name = col("column_name") if "column_name" in df.columns else lit(None)
    keys = {
        "section": lit(section),
        "column_name": column_name.cast("string"),
        "label": lit(label).cast("string"),
    }
    metric_map = map_from_arrays(
        lit(list(metrics)), array(*[expr.cast("double") for expr in metrics.values()])
    )
    return df.select(
        *alias_columns(keys), explode(metric_map).alias("metric", "value")
    ).filter(isnotnull("value"))


def _columns_by_name(*names: str) -> dict[str, Column]:
    return {name: col(name) for name in names}


def _table_sections(df: DataFrame, row_count: int) -> DataFrame:
    """Compute row, column and duplicate counts, and the frequency of each missing-value pattern.

    To limit the shuffle, full rows are compared only when their non-text columns hash to the same value.
    """
    null_columns = concat_ws(",", *[when(isnull(name), name) for name in df.columns])
    patterns = df.groupBy(null_columns.alias("missing")).agg(count("*").alias("n_rows"))
    non_text_columns = [
        field.name
        for field in df.schema
        if profile.classify_column(field) != profile.TEXT
    ]
    hashed = df.withColumn("_hash", xxhash64(*non_text_columns))
    duplicate_hashes = checkpointed(
        hashed.groupBy("_hash").count().filter(col("count") > 1)
    )
    candidates = prefilter_by_keys(hashed, "_hash", duplicate_hashes, "_hash")
    duplicate_counts = candidates.groupBy(*df.columns).agg(
        (count("*") - 1).alias("_surplus")
    )
    duplicate_total = duplicate_counts.agg(
        coalesce(F.sum("_surplus"), lit(0)).alias("n_duplicate_rows")
    )
    metrics = {
        "n_rows": lit(row_count),
        "n_columns": lit(len(df.columns)),
    } | _columns_by_name("n_duplicate_rows")
    pattern_section = _unpivot_metrics(
        patterns, "missing_pattern", _columns_by_name("n_rows"), col("missing")
    )
    return _unpivot_metrics(duplicate_total, "table", metrics).union(pattern_section)


def _column_section(summaries: DataFrame) -> DataFrame:
    metrics = _columns_by_name(
        *summaries.drop("column_name", "kind", "min_time", "max_time").columns
    )
    metrics |= {name: unix_micros(name) for name in ("min_time", "max_time")}
    metrics |= {
        f"{stat}_share": try_divide(f"n_{stat}", "n_rows")
        for stat in ("null", "distinct", "zero")
    }
    return _unpivot_metrics(summaries, "column", metrics)


def _compute_column_ranges(numeric_df: DataFrame) -> DataFrame:
    metrics = {
        "low": F.min("value"),
        "high": F.max("value"),
        "mean": profile.weighted_mean(col("value")),
    }
    return numeric_df.groupBy("column_name").agg(*alias_columns(metrics))


def _compute_percentiles(
    numeric_df: DataFrame, fields: Sequence[StructField]
) -> Percentiles:
    """Compute exact percentiles per column, after rounding numbers to two decimals and timestamps to seconds."""
    units = {
        f.name: (
            Fraction(10**6)
            if profile.classify_column(f) == profile.TIME
            else Fraction(1, 100)
        )
        for f in fields
    }
    series = {
        name: when(col("column_name") == name, rint(col("value") / float(unit)))
        for name, unit in units.items()
    }
    quantiles = exact_quantiles(
        numeric_df, series, [Fraction(pct, 100) for pct in PERCENTILES], weight="n_rows"
    )
    return {
        name: {
            pct: float(value * units[name])
            for pct, value in zip(PERCENTILES, values, strict=True)
        }
        for name, values in quantiles.items()
        if values
    }


def _distribution_sections(
    numeric_df: DataFrame, percentiles: Percentiles
) -> DataFrame:
    """Report percentiles, standard deviation, skewness, kurtosis and a histogram for each column.

    ``numeric_df`` must already be joined with the output of ``_compute_column_ranges``.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    n = F.sum("n_rows")
    deviation = when(low < high, value - col("mean")).otherwise(0)
    m2, m3, m4 = (profile.weighted_mean(F.pow(deviation, power)) for power in (2, 3, 4))
    metrics = {
        "std": sqrt(try_divide(m2 * n, n - 1)),
        "skewness": try_divide(m3, F.pow(m2, 1.5)),
        "kurtosis": try_divide(m4, m2 * m2) - 3,
    }
    stats = _unpivot_metrics(
        numeric_df.groupBy("column_name").agg(*alias_columns(metrics)),
        "distribution",
        _columns_by_name(*metrics),
    )

    scaled_value = coalesce(try_divide(value - low, high - low), lit(0.0))
    bin_no = least(floor(scaled_value * HISTOGRAM_BINS), lit(HISTOGRAM_BINS - 1))
    bins = numeric_df.groupBy("column_name", "low", "high", bin_no.alias("bin_no")).agg(
        n.alias("n_rows")
    )
    start, end = (
        evenly_spaced(low, high, col("bin_no") + offset, HISTOGRAM_BINS + 1)
        for offset in (0, 1)
    )
    histogram = _unpivot_metrics(
        bins,
        "histogram",
        {"start": start, "end": end, "n_rows": col("n_rows")},
        col("bin_no"),
    )

    percentile_rows = [
        ("distribution", name, None, f"p{pct}", percentile)
        for name, column_percentiles in percentiles.items()
        for pct, percentile in column_percentiles.items()
    ]
    return union_all(
        [
            stats,
            histogram,
            create_local_df(numeric_df.sparkSession, percentile_rows, stats.schema),
        ]
    )


def _text_sections(value_counts: DataFrame) -> DataFrame:
    text_df = value_counts.filter(isnotnull("text"))
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    metrics = {
        "n_distinct": count("*"),
        "mean_words": profile.weighted_mean(col("n_words")),
    }
    for name, char_class in CHARACTER_CLASSES.items():
        metrics[name] = F.sum(
            length(regexp_replace("text", f"[^{char_class}]+", "")) * col("n_rows")
        )
    column_stats = (
        text_df.withColumn("n_words", size(words))
        .groupBy("column_name")
        .agg(*alias_columns(metrics))
    )
    exploded_words = text_df.select(
        "column_name", explode(words).alias("word"), "n_rows"
    )
    word_counts = exploded_words.groupBy("column_name", "word").agg(
        F.sum("n_rows").alias("n_uses")
    )
    top_words = top_n_per_group(
        word_counts, "column_name", [desc("n_uses"), "word"], profile.TOP_VALUES_LIMIT
    )
    text_section = _unpivot_metrics(column_stats, "text", _columns_by_name(*metrics))
    return text_section.union(
        _unpivot_metrics(top_words, "top_word", _columns_by_name("n_uses"), col("word"))
    )


def _association_section(
    df: DataFrame, percentiles: Percentiles, cardinalities: Mapping[str, int]
) -> DataFrame:
    """Compute Cramer's V for every column pair, treating each distinct ID or text value as a category.

    Numeric and timestamp columns are binned by decile. Pairs that include one are reported as
    ``cramers_v_by_decile``.
    """

    def to_categorical(name: str) -> Column:
        if name not in percentiles:
            return col(name)
        value = profile.get_typed_value(df.schema[name])[1]
        edges = lit(sorted({percentiles[name][pct] for pct in DECILES}))
        # A separate comparison per edge would make the scan's generated code too large for the JVM to compile.
        return when(value.isNotNull(), size(F.filter(edges, lambda edge: value > edge)))

    sorted_columns = sorted(
        df.columns,
        key=lambda name: 0 if name in percentiles else -cardinalities.get(name, 0),
    )
    associations = cramers_v(
        df.select(*[to_categorical(name).alias(name) for name in sorted_columns])
    )
    pair = array_intersect(lit(df.columns), array("column_a", "column_b"))
    is_binned = arrays_overlap(pair, lit(list(percentiles)).cast("array<string>"))
    strength = col("cramers_v")
    metrics = {
        "cramers_v": when(~is_binned, strength),
        "cramers_v_by_decile": when(is_binned, strength),
    }
    return _unpivot_metrics(
        associations.withColumn("column_name", pair[0]), "association", metrics, pair[1]
    )


def _correlation_section(df: DataFrame, means: Mapping[str, float]) -> DataFrame:
    """Compute pairwise Pearson correlations from centred cross products. Nulls are treated as the column mean."""
    deviations = df.select(
        *[(col(name) - mean).alias(name) for name, mean in means.items()]
    )

    def sum_products(a: str, b: str) -> Column:
        return F.sum(col(a) * col(b))

    def correlate_pair(a: str, b: str) -> Column:
        r = try_divide(
            sum_products(a, b), sqrt(sum_products(a, a) * sum_products(b, b))
        )
        return struct(
            lit(a).alias("column_name"), lit(b).alias("column_b"), r.alias("pearson_r")
        )

    corr_df = deviations.agg(
        array(*[correlate_pair(*pair) for pair in combinations(means, 2)]).alias(
            "cells"
        )
    )
    return _unpivot_metrics(
        corr_df.select(inline("cells")),
        "association",
        _columns_by_name("pearson_r"),
        col("column_b"),
    )


def _with_alerts(report: DataFrame) -> DataFrame:
    def matches_rule(
        section: str, metrics: str, lower_bound: float, upper_bound: float
    ) -> Column:
        is_applicable = (col("section") == section) & col("metric").isin(
            metrics.split()
        )
        return is_applicable & F.abs("value").between(
            float(lower_bound), float(upper_bound)
        )

    alert = coalesce(
        *[when(matches_rule(*rule), name) for name, rule in ALERT_RULES.items()]
    )
    entries = array(
        struct("section", "metric"),
        struct(lit("alert").alias("section"), alert.alias("metric")),
    )
    exploded = report.select("column_name", "label", "value", inline(entries))
    return exploded.filter(isnotnull("metric")).select(*report.columns)


def profile_table(df: DataFrame) -> DataFrame:
    """Build the profile report for a table. Requires at least one numeric or timestamp column."""
    spark = df.sparkSession
    value_counts = checkpointed(profile.value_counts(df))
    numeric_fields = [
        field
        for field in df.schema
        if profile.classify_column(field) in (profile.NUMBER, profile.TIME)
    ]
    numeric_df = value_counts.select(
        "column_name", profile.value_as_number().alias("value"), "n_rows"
    ).dropna()
    numeric_df = numeric_df.filter(
        col("column_name").isin([field.name for field in numeric_fields])
    )
    ranges = _compute_column_ranges(numeric_df)
    top_values = profile.get_top_values(value_counts)
    actions = {
        "size": df.count,
        "ranges": ranges.collect,
        "leaders": top_values.collect,
        "n_values": value_counts.groupBy("column_name").count().collect,
        "percentiles": lambda: _compute_percentiles(numeric_df, numeric_fields),
    }
    row_count, range_rows, top_value_rows, cardinalities, percentiles = (
        run_concurrently(spark, actions).values()
    )

    broadcast_ranges = broadcast(create_local_df(spark, range_rows, ranges.schema))
    frequencies = _columns_by_name("position", "n_rows") | {
        "share": try_divide("n_rows", lit(row_count))
    }
    sections = [
        _table_sections(df, row_count),
        _column_section(profile.summarise_columns(df, value_counts)),
        _distribution_sections(
            numeric_df.join(broadcast_ranges, "column_name"), percentiles
        ),
        _unpivot_metrics(
            create_local_df(spark, top_value_rows, top_values.schema),
            "top_value",
            frequencies,
            col("value"),
        ),
        _text_sections(value_counts),
        _association_section(df, percentiles, dict(cardinalities)),
    ]
    nonconstant_means = {
        row.column_name: row.mean for row in range_rows if row.low < row.high
    }
    means = {
        f.name: nonconstant_means[f.name]
        for f in numeric_fields
        if f.name in nonconstant_means and profile.classify_column(f) == profile.NUMBER
    }
    if len(means) > 1:
        sections.append(_correlation_section(df, means))
    return _with_alerts(union_all(sections))


def profile_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the profile of the mart and its features: distributions, text, associations and alerts."""
    report = profile_table(with_features(read_mart(spark, source_dir))).hint(
        "rebalance"
    )
    return (
        Warehouse(spark, warehouse_dir).table("analysis.profile_report").replace(report)
    )
