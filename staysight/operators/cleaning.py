"""Cleaning: fill, outlier fences, exact-repeat removal and date parsing.

The steps run in a fixed order because each fence is computed on the rows
that survived the previous step: fill -> price fence -> stay fence -> dedup
-> dates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight import schema
from staysight.functions import dates
from staysight.operators.ranking import quantile_values


@dataclass(frozen=True)
class Fences:
    """Interquartile outlier fences of one measure."""

    measure: str
    q1: float | None
    q3: float | None

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None or self.q3 is None else self.q3 - self.q1

    @property
    def lower(self) -> float | None:
        return None if self.iqr is None else max(0.0, self.q1 - 1.5 * self.iqr)

    @property
    def upper(self) -> float | None:
        return None if self.iqr is None else self.q3 + 1.5 * self.iqr


def fill_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL children, agent and company become 0; every other column is untouched."""
    columns = columns or schema.FILL_ZERO_COLUMNS
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType))
                           for c in columns})


def fill_audit(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Missing values per filled column before and after the fill, in one pass."""
    columns = columns or schema.FILL_ZERO_COLUMNS
    both = fill_missing(raw.withColumns({f"_raw_{c}": F.col(c) for c in columns}), columns)
    row = both.agg(*[F.count_if(F.col(c).isNull()).alias(c) for p in columns for c in (f"_raw_{p}", p)])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_raw_{c}").cast("long").alias("missing_before"),
                 F.col(c).cast("long").alias("missing_after"))
        for c in columns])).alias("r")).select("r.*")


def fences(df: DataFrame, measure: str) -> Fences:
    """Exact linearly interpolated quartile fences of a column's non-NULL values."""
    q1, q3 = quantile_values(df, measure, [0.25, 0.75])
    return Fences(measure, q1, q3)


def within(col: str, f: Fences):
    if f.lower is None:
        return F.lit(False)
    return F.col(col).isNotNull() & F.col(col).between(F.lit(f.lower), F.lit(f.upper))


def with_total_stays(df: DataFrame) -> DataFrame:
    return df.withColumn("total_stays",
                         (F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")).cast("int"))


def filter_price(df: DataFrame) -> tuple[DataFrame, Fences]:
    """Keep rows whose adr is non-NULL, at least 0 and within its fences."""
    f = fences(df, "adr")
    return df.where(within("adr", f) & (F.col("adr") >= 0)), f


def filter_stays(df: DataFrame) -> tuple[DataFrame, Fences]:
    """Add total_stays and keep rows within its fences, taken after the price filter."""
    staged = with_total_stays(df)
    f = fences(staged, "total_stays")
    return staged.where(within("total_stays", f)), f


def repeat_groups(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per group of rows equal in every source column (NULL equals NULL).

    Columns: the group's values, ``row_id`` (its lowest) and ``copies``.
    Grouping aggregates map-side first, so a group holding a third of the
    rows is reduced before the shuffle.
    """
    columns = columns or schema.SOURCE_NAMES
    return df.groupBy(*columns).agg(F.min(schema.ID_COLUMN).alias(schema.ID_COLUMN),
                                    F.count(F.lit(1)).alias("copies"))


#: Rows whose copies one task looks for.
COMPARED_ROWS = 500_000


def deduplicate(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep the lowest row_id of each group of exact repeats, with all its columns.

    Only rows that share their hash with another one are compared in full. The others
    pass by, so no task has to hold the distinct rows it reads. The number of tasks
    follows from the number of rows, which bounds what each of them holds.
    """
    columns = columns or schema.SOURCE_NAMES
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // COMPARED_ROWS))
    shared = (hashed.select("_hash").repartition(tasks, "_hash").groupBy("_hash")
              .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"))
    # Only the short list of hashes is held; the rows stream past it unsorted.
    shared = shared.hint("shuffle_hash")
    alone = hashed.join(shared, "_hash", "left_anti").select(*df.columns)
    extra = [c for c in df.columns if c not in columns and c != schema.ID_COLUMN]
    # Derived columns are functions of the source columns, so they group along.
    # Grouped by their hash as well, the rows stay where the join has dealt them.
    grouped = (hashed.join(shared, "_hash", "left_semi").groupBy("_hash", *columns, *extra)
               .agg(F.min(schema.ID_COLUMN).alias(schema.ID_COLUMN)).select(*df.columns))
    return alone.unionByName(grouped).select(schema.ID_COLUMN, *[c for c in df.columns if c != schema.ID_COLUMN])


def normalize_dates(df: DataFrame) -> DataFrame:
    """Parse reservation_status_date and build arrival_date; failures become NULL."""
    return (df.withColumn("reservation_status_date",
                          dates.parse_iso_date(F.col("reservation_status_date")))
            .withColumn("arrival_date",
                        dates.arrival_date(F.col("arrival_date_year"),
                                           F.col("arrival_date_month"),
                                           F.col("arrival_date_day_of_month"))))


CLEANED_COLUMNS = [schema.ID_COLUMN, *schema.SOURCE_NAMES, *schema.CLEANED_EXTRA]


@dataclass
class CleaningResult:
    """The cleaned rows and what the cleaning measured on the way."""

    cleaned: DataFrame
    filled: DataFrame
    price_kept: DataFrame
    stay_kept: DataFrame
    price_fences: Fences
    stay_fences: Fences


def clean(raw: DataFrame) -> CleaningResult:
    """Run the full cleaning in order over raw booking rows (row_id + 33 columns)."""
    base = raw.select(schema.ID_COLUMN, *schema.SOURCE_NAMES)
    filled = fill_missing(base)
    price_kept, price_f = filter_price(filled)
    stay_kept, stay_f = filter_stays(price_kept)
    deduped = deduplicate(stay_kept)
    cleaned = normalize_dates(deduped).select(*CLEANED_COLUMNS)
    return CleaningResult(cleaned, filled, price_kept, stay_kept, price_f, stay_f)


def clean_bookings(raw: DataFrame) -> DataFrame:
    """The cleaned booking table: row_id, 33 source columns, total_stays, arrival_date."""
    return clean(raw).cleaned


def drop_leakage(cleaned: DataFrame) -> DataFrame:
    """The modeling base: the cleaned rows without the two outcome columns."""
    return cleaned.drop(*[c for c in schema.LEAKAGE_COLUMNS if c in cleaned.columns])


def iqr_report(filled: DataFrame, price_kept: DataFrame, price_f: Fences,
               stay_f: Fences) -> DataFrame:
    """Fences of adr and total_stays with counts below, above and outside them."""
    spark = filled.sparkSession
    adr = F.col("adr")
    adr_counts = filled.agg(
        F.count_if(adr < 0).alias("below_count"),
        F.count_if(adr > F.lit(price_f.upper)).alias("above_count"),
        F.count_if(~F.coalesce(adr.between(F.lit(price_f.lower), F.lit(price_f.upper)),
                               F.lit(False))).alias("outside_count"))
    stays = with_total_stays(price_kept)
    ts = F.col("total_stays")
    stay_counts = stays.agg(
        F.count_if(ts < F.lit(stay_f.lower)).alias("below_count"),
        F.count_if(ts > F.lit(stay_f.upper)).alias("above_count"),
        F.count_if(~F.coalesce(ts.between(F.lit(stay_f.lower), F.lit(stay_f.upper)),
                               F.lit(False))).alias("outside_count"))

    def frame(f: Fences, counts: DataFrame) -> DataFrame:
        head = spark.createDataFrame(
            [(f.measure, f.q1, f.q3, f.iqr, f.lower, f.upper)],
            "measure string, q1 double, q3 double, iqr double, lower_bound double, upper_bound double")
        return head.crossJoin(counts)

    return frame(price_f, adr_counts).unionByName(frame(stay_f, stay_counts))


def funnel(result: CleaningResult, raw: DataFrame) -> DataFrame:
    """Row counts per cleaning stage, and the rows removed overall.

    The filter stages are counted in one pass over the filled rows with the
    same fence predicates the cleaning applied; the repeat removal is
    counted on the cleaned rows.
    """
    spark = raw.sparkSession
    price_ok = within("adr", result.price_fences) & (F.col("adr") >= 0)
    stays = F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")
    f = result.stay_fences
    stay_ok = (stays.between(F.lit(f.lower), F.lit(f.upper)) if f.lower is not None
               else F.lit(False))
    row = result.filled.agg(F.count(F.lit(1)).alias("n"),
                            F.count_if(price_ok).alias("price"),
                            F.count_if(price_ok & stay_ok).alias("stay")).first()
    counts = {"raw": row["n"], "after_fill": row["n"], "after_price_filter": row["price"],
              "after_stay_filter": row["stay"]}
    counts["after_dedup"] = result.cleaned.count()
    counts["final"] = counts["after_dedup"]
    counts["removed"] = counts["raw"] - counts["final"]
    return spark.createDataFrame(list(counts.items()), "stage string, row_count bigint")
