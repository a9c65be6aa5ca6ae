"""Typical source database queries, implemented in Spark with the source engines' semantics."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions import dialects, parsing, temporal
from tableferry.functions.json_text import prepare_json_document, json_scalar
from tableferry.functions.nulls import null_non_finite
from tableferry.functions.patterns import PATTERN_KINDS
from tableferry.operators import aggregates, ordering
from tableferry.operators.joins import salted_join
from tableferry.sources.tables import read_table, read_tables

_NAME_PATTERNS = (
    *[
        (kind, pattern)
        for kind in ("like", "like_ascii", "ilike")
        for pattern in ("zeb%", "%mir", "%Zébr_k%")
    ],
    ("similar", "(Zeb|Kelv)%(mir|tul)"),
)


def filter_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the free meal rate for mid-sized evening and charter schools."""
    enrollment = F.col("enrollment_5_17")
    rate = dialects.real_quotient(null_non_finite(F.col("free_meal_5_17")), enrollment)
    return (
        read_table(spark, data_dir, "frpm")
        .filter(
            enrollment.between(100, 2000)
            & ((F.col("option_type") == "Evening") | (F.col("charter_yn") == 1))
        )
        .select(
            "cds_code",
            "academic_year",
            "school_name",
            enrollment,
            rate.alias("free_rate"),
        )
        .filter("free_rate IS NOT NULL")
    )


def pattern_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pupil names matching each pattern under each engine's case-sensitivity rules, in a single scan."""
    stack_args = []
    for kind, pattern in _NAME_PATTERNS:
        matched_row_no = F.when(
            PATTERN_KINDS[kind](F.col("pupil_name"), pattern), F.col("row_no")
        )
        stack_args += [
            F.lit(kind),
            F.lit(pattern),
            F.count(matched_row_no),
            F.min(matched_row_no),
        ]
    stacked = F.stack(F.lit(len(_NAME_PATTERNS)), *stack_args).alias(
        "kind", "pattern", "matching_rows", "first_row_no"
    )
    return read_table(spark, data_dir, "roster_export").select(stacked)


def null_safe_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schools per county whose city and mail city differ, using null-safe and standard comparisons."""
    city = F.col("city")
    mail_city = F.col("mail_city")
    by_county = read_table(spark, data_dir, "schools").groupBy("county")
    return by_county.agg(
        F.count_if(~city.eqNullSafe(mail_city)).alias("distinct_rows"),
        F.count_if(city.eqNullSafe(mail_city)).alias("not_distinct_rows"),
        F.count_if(city != mail_city).alias("unequal_rows"),
    )


def affinity_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per county, comparing text codes with numeric literals using SQLite's text affinity."""
    as_text = dialects.text_affinity
    by_county = read_table(spark, data_dir, "frpm").groupBy("county_code")
    return by_county.agg(
        F.count_if(
            (F.col("low_grade") == as_text(9)) & (F.col("high_grade") == as_text(12))
        ).alias("grades_9_to_12"),
        F.count_if(F.col("high_grade") < as_text(8)).alias("high_below_8"),
        F.count_if(F.col("academic_year").between(as_text(2022), as_text(2023))).alias(
            "years_in_range"
        ),
        F.count_if(F.col("charter_yn") == 1).alias("charters"),
    )


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to its school and that school's math score.

    The two smaller tables are joined first, so the skewed claims are shuffled at most once.
    """
    claims, schools, scores = read_tables(
        spark, data_dir, "meal_claims", "schools", "satscores"
    ).values()
    school_scores = schools.join(scores, F.col("cds_code") == F.col("cds")).select(
        "cds_code", "school", "county", "avg_scr_math"
    )
    joined = salted_join(
        claims.select("claim_id", "cds_code", "meals"), school_scores, ["cds_code"]
    )
    return joined.select(
        "claim_id", "cds_code", "meals", "school", "county", "avg_scr_math"
    )


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all schools opened after 1991 or closed before 2000, with yearly enrollment where available."""
    schools, frpm = read_tables(spark, data_dir, "schools", "frpm").values()
    filtered_schools = schools.filter(
        "open_date >= DATE '1992-01-01' OR closed_date < DATE '2000-01-01'"
    )
    counts = frpm.select(
        "cds_code", F.lit(True).alias("has_counts"), "academic_year", "enrollment_k12"
    )
    joined = salted_join(
        counts,
        filtered_schools.select("cds_code", "school", "phone"),
        ["cds_code"],
        "right",
    )
    return joined.select(
        "cds_code", "school", "phone", "has_counts", "academic_year", "enrollment_k12"
    ).fillna(False)


def derived_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return districts where an administrator has one of the two most common first names."""
    schools = read_table(spark, data_dir, "schools")
    top_names = aggregates.most_frequent(schools, "adm_fname1", 2)
    matched_schools = schools.join(F.broadcast(top_names), "adm_fname1")
    return matched_schools.selectExpr(
        "adm_fname1", "district", "frequency AS name_count"
    ).distinct()


def scalar_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return school years with an above-average enrollment gap in the county with the most closed schools."""
    frpm, schools = read_tables(spark, data_dir, "frpm", "schools").values()
    gap = null_non_finite(F.col("enrollment_k12")) - null_non_finite(
        F.col("enrollment_5_17")
    )
    gaps = frpm.select("cds_code", "academic_year", gap.alias("gap")).filter(
        "gap IS NOT NULL"
    )
    school_totals = gaps.groupBy("cds_code").agg(
        F.sum("gap").alias("total"), F.count("*").alias("years")
    )
    mean_gap = (
        school_totals.join(schools, "cds_code", "left_semi")
        .select(F.sum("total") / F.sum("years"))
        .scalar()
    )
    closed_schools = schools.filter("status_type = 'Closed'")
    top_county = (
        aggregates.most_frequent(closed_schools, "county", 1).select("county").scalar()
    )
    county_schools = schools.filter(F.col("county") == top_county).select(
        "cds_code", "county", "school"
    )
    return (
        salted_join(gaps, county_schools, ["cds_code"])
        .select(
            "cds_code",
            "academic_year",
            "county",
            "school",
            "gap",
            mean_gap.alias("mean_gap"),
        )
        .filter("gap > mean_gap")
    )


def semi_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag schools with a rejected claim using EXISTS and IN semantics, whose negations handle nulls differently.

    NOT IN would make Spark broadcast the whole set. An equi-join and a null flag give the same results.
    """
    schools, claims = read_tables(spark, data_dir, "schools", "meal_claims").values()
    rejected_claims = claims.filter(~F.col("approved")).select("cds_code")
    has_null_key = rejected_claims.filter("cds_code IS NULL").exists()
    has_match = F.isnotnull("found")
    is_in = F.when(has_match, True).when(~has_null_key, False)
    joined = schools.join(
        rejected_claims.distinct().withColumn("found", F.lit(True)), "cds_code", "left"
    )
    return joined.select(
        "cds_code",
        has_match.alias("exists_match"),
        (~has_match).alias("not_exists_match"),
        is_in.alias("in_match"),
        (~is_in).alias("not_in_match"),
    )


def global_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, exact distinct counts, sums, the mean and min/max values over all claims.

    In a single aggregation, two distinct counts would triple the rows and the string minimum would force
    a sort-based aggregate. As a scalar subquery, each distinct count scans only its own column.
    """
    claims = read_table(spark, data_dir, "meal_claims")
    return claims.agg(
        F.count("*").alias("claims"),
        F.count("meals").alias("claims_with_meals"),
        claims.select(F.count_distinct("cds_code")).scalar().alias("distinct_schools"),
        claims.select(F.count_distinct("claim_uuid")).scalar().alias("distinct_tokens"),
        F.sum("meals").alias("total_meals"),
        F.avg("meals").alias("mean_meals"),
        F.sum("amount").alias("total_amount"),
        F.min("served_on").alias("first_day"),
        F.max("served_on").alias("last_day"),
        F.min("meal_type").alias("lowest_meal_type"),
    )


def group_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district and funding type groups with a mean math score above 400.

    Rows are pre-aggregated per school, so the join processes no duplicates and needs no deduplication.
    """
    scores, frpm = read_tables(spark, data_dir, "satscores", "frpm").values()
    group_keys = ["district_name", "charter_funding_type"]
    return (
        frpm.groupBy("cds_code", *group_keys)
        .agg(F.count("*").alias("years"))
        .join(scores, F.col("cds_code") == F.col("cds"))
        .groupBy(group_keys)
        .agg(
            F.sum("years").alias("row_count"),
            F.count("*").alias("school_count"),
            (F.sum(F.col("avg_scr_math") * F.col("years")) / F.sum("years")).alias(
                "mean_math"
            ),
        )
        .filter("mean_math > 400")
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct school count for each meal type and approval status."""
    grouped = read_table(spark, data_dir, "meal_claims").groupBy(
        "meal_type", "approved"
    )
    return grouped.agg(F.count_distinct("cds_code").alias("schools"))


def conditional_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of locally funded to otherwise funded charter schools per county, as a percentage."""
    local = F.count_if(F.col("funding_type") == "Local")
    other = F.count_if(F.col("funding_type") != "Local")
    charters = read_table(spark, data_dir, "schools").filter("charter = 1")
    percentage = dialects.real_quotient(local * 100, other)
    return charters.groupBy("county").agg(
        local.alias("local_schools"),
        other.alias("other_schools"),
        percentage.alias("percentage"),
    )


def string_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each district's school names in code point order."""
    names = aggregates.string_aggregate(
        read_table(spark, data_dir, "schools"), ["district"], "school", ", "
    )
    return names.toDF("district", "school_names", "name_count")


def rank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each claim's global rank, dense rank and row number by meal count."""
    claims = read_table(spark, data_dir, "meal_claims").select("claim_id", "meals")
    ranked = ordering.rank_rows(claims, "meals", ["claim_id"], descending=True)
    return ranked.selectExpr(
        "claim_id",
        "meals",
        "rank AS meals_rank",
        "dense_rank AS meals_dense_rank",
        "row_position",
    )


def top_n_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's claims ranked in the top five by meal count, including ties."""
    claims = read_table(spark, data_dir, "meal_claims").select(
        "claim_id", "cds_code", "meals"
    )
    return ordering.top_ranked(claims, ["cds_code"], "meals", 5, "meals_rank")


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three schools with the highest proportion of high scorers."""
    scores, schools = read_tables(spark, data_dir, "satscores", "schools").values()
    rate = dialects.real_quotient(F.col("num_ge1500"), F.col("num_tst_takr")).alias(
        "high_rate"
    )
    school_rates = scores.join(schools, F.col("cds") == F.col("cds_code")).select(
        "cds_code", "school", "phone", rate
    )
    return ordering.get_page(
        school_rates, [F.desc_nulls_last("high_rate"), "cds_code"], size=3
    )


def limit_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the third page of schools ordered by total meals claimed, with ten rows per page."""
    claims = read_table(spark, data_dir, "meal_claims").filter("cds_code IS NOT NULL")
    totals = claims.groupBy("cds_code").agg(F.sum("meals").alias("total_meals"))
    return ordering.get_page(
        totals, [F.desc_nulls_last("total_meals"), "cds_code"], size=10, skip=20
    )


def null_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's sort positions by reading score under SQLite and PostgreSQL null ordering."""
    scores = read_table(spark, data_dir, "satscores").select("cds", "avg_scr_read")
    positions = ordering.positions_by_dialect(
        scores, "avg_scr_read", ["cds"], ["sqlite", "postgresql"]
    )
    return positions.select(
        "dialect", "cds", "avg_scr_read", "asc_position", "desc_position"
    )


def arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 64-bit arithmetic to meals and sittings. Integer division truncates; division by zero returns null."""
    meals = F.col("meals").cast("bigint")
    sittings = F.col("sittings")
    return read_table(spark, data_dir, "meal_claims").select(
        "claim_id",
        (meals + sittings).alias("total"),
        (meals * sittings).alias("product"),
        F.abs(meals - sittings).alias("distance"),
        dialects.whole_quotient(meals, sittings).alias("whole_quotient"),
        dialects.real_quotient(meals, sittings).alias("real_quotient"),
    )


def casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert roster attendance and scores to numbers using both strict parsing and SQLite's lenient casts."""
    days = F.col("days_present")
    score = F.col("score")
    return read_table(spark, data_dir, "roster_export").select(
        "row_no",
        parsing.parse_integer(days).alias("safe_int"),
        dialects.lenient_integer(days).alias("lenient_int"),
        parsing.parse_number(score).alias("safe_real"),
        dialects.lenient_real(score).alias("lenient_real"),
    )


def conditionals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each claim's size class (CASE) and payable meals (IF). Null conditions fall through to ELSE."""
    meals = F.col("meals")
    size_class = (
        F.when(meals < 0, "correction")
        .when(meals < 50, "small")
        .when(meals >= 50, "large")
        .otherwise("unknown")
    )
    payable = F.when(F.col("approved"), meals).otherwise(0)
    claims = read_table(spark, data_dir, "meal_claims")
    return claims.select(
        "claim_id", size_class.alias("size_class"), payable.alias("payable_meals")
    )


def string_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply concat, substring, instr, length and lower to school columns, propagating nulls."""
    return read_table(spark, data_dir, "schools").select(
        "cds_code",
        F.concat("adm_fname1", F.lit(" "), "adm_lname1").alias("admin_name"),
        F.substring("zip", 1, 5).alias("zip5"),
        F.instr("adm_email1", "@").alias("at_position"),
        F.length("school").alias("name_length"),
        F.lower("city").alias("city_lower"),
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims per UTC submission date since 2024, and how many were served that day or in an earlier year."""
    day = F.col("submitted_day")
    return (
        read_table(spark, data_dir, "meal_claims")
        .filter(F.col("submitted_at") >= datetime(2024, 1, 1, tzinfo=UTC))
        .withColumn("submitted_day", temporal.to_utc_date(F.col("submitted_at")))
        .groupBy(day)
        .agg(
            temporal.format_year(day).alias("year_text"),
            F.year(day).alias("year_number"),
            F.count("*").alias("claims"),
            F.count_if(F.col("served_on") == day).alias("served_same_day"),
            F.count_if(F.year("served_on") < F.year(day)).alias("served_earlier_year"),
        )
    )


def date_parse_trunc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pupil count and latest UTC update date per enrollment month, parsing the dates from strings."""
    month = F.trunc(parsing.parse_date(F.col("enrolled_on")), "month").alias(
        "enrolled_month"
    )
    update_date = temporal.to_utc_date(parsing.parse_instant(F.col("updated_at")))
    by_month = read_table(spark, data_dir, "roster_export").groupBy(month)
    return by_month.agg(
        F.count("*").alias("pupils"), F.max(update_date).alias("last_update_day")
    )


def current_time_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claims with past, future or unknown submission times, relative to the current timestamp."""
    submitted = F.col("submitted_at")
    period = (
        F.when(submitted.isNull(), "unknown")
        .when(submitted > F.current_timestamp(), "future")
        .otherwise("past")
    )
    by_period = read_table(spark, data_dir, "meal_claims").groupBy(
        period.alias("period")
    )
    return by_period.agg(
        F.count("*").alias("claims"),
        F.min(submitted).alias("earliest"),
        F.max(submitted).alias("latest"),
    )


def json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract four scalars from each claim's JSON details, returning nulls for malformed JSON."""
    paths = {
        "channel": "$.channel",
        "audit_level": "$.audit.level",
        "audit_passed": "$.audit.passed",
        "first_flag": "$.flags[0]",
    }
    claims = read_table(spark, data_dir, "meal_claims").withColumn(
        "document", prepare_json_document(F.col("details"))
    )
    return claims.select(
        "claim_id",
        *[
            json_scalar(F.col("document"), path).alias(name)
            for name, path in paths.items()
        ],
    )


def array_any_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ANY and ALL over each claim's array columns using three-valued logic."""
    any_milk = dialects.any_element(
        F.col("allergens"), lambda allergen: allergen == "milk"
    )
    all_above = dialects.all_elements(F.col("daily_counts"), lambda count: count > 10)
    claims = read_table(spark, data_dir, "meal_claims")
    return claims.select(
        "claim_id",
        any_milk.alias("any_milk"),
        (~any_milk).alias("none_milk"),
        all_above.alias("all_above_10"),
    )
