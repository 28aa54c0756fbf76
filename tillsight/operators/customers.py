"""Customer master and loyalty preparation.

A customer profile comes from the latest master export row of an id or, for
accounts known only to the loyalty programme, from their earliest enrolment.
All per-id choices are aggregates over an explicit order key, which combine
before rows of one id meet, so a heavily repeated id never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.config import RunParams, ScoreRules
from tillsight.functions.dates import age_years, parse_dob, parse_stamp, stamp_layout, whole_days, ts_literal
from tillsight.functions.text import first_token, normalize_branch_text, title_case
from tillsight.operators.dealing import deal
from tillsight.operators.joins import bounded_broadcast

MASTER_COLUMNS = ("customer_id", "name", "dob", "brand", "createdAt", "updatedAt", "email", "phone")

# Parts that the rows of one id are spread over before one is chosen.
ID_PARTS = 16


def _epoch_micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", ts_literal(dt.datetime(1970, 1, 1)), ts)


def branch_text_column(states: DataFrame) -> Column:
    """The raw home-branch text: ``branch_no`` when the export has it, else ``brand``."""
    if "branch_no" in states.columns:
        return F.col("branch_no").cast("string")
    if "brand" in states.columns:
        return F.col("brand").cast("string")
    return F.lit(None).cast("string")


def exclude_test_users(states: DataFrame, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Drop master rows whose raw name starts with the test prefix (case-sensitive).

    NULL, empty and blank names stay; so do 'test user 3' and ' Test User 9'.
    """
    is_test = F.coalesce(F.col("name").startswith(rules.test_user_prefix), F.lit(False))
    return states.where(~is_test)


def _optional(df: DataFrame, name: str, dtype: str = "string") -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def parse_customer_dates(states: DataFrame, loyalty: DataFrame | None) -> DataFrame:
    """Creation and change stamps of master and loyalty rows as timestamps (junk gives NULL)."""
    master = states.select(
        F.lit("master").alias("source"), F.col("customer_id"),
        parse_stamp(F.col("createdAt")).alias("created_at"),
        parse_stamp(_optional(states, "updatedAt")).alias("updated_at"))
    if loyalty is None:
        return master
    enrolled = loyalty.select(
        F.lit("loyalty").alias("source"), F.col("account_no").alias("customer_id"),
        parse_stamp(F.col("createdAt")).alias("created_at"),
        parse_stamp(_optional(loyalty, "updatedAt")).alias("updated_at"))
    return master.unionByName(enrolled)


def _smallest_per_id(rows: DataFrame, size: int, value: str) -> DataFrame:
    """Each ``customer_id`` with its smallest ``value``, in tasks that follow ``size``, a number of rows.

    The rows of a heavily repeated id meet in one task only after each part has kept one.
    """
    rows = rows.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(ID_PARTS)))
    for keys in (["customer_id", "part"], ["customer_id"]):
        rows = deal(rows, size, *keys).groupBy(*keys).agg(F.min(value).alias(value))
    return rows


def dedup_customer_master(states: DataFrame) -> DataFrame:
    """One row per customer id: the row with the latest parsed ``updatedAt``.

    Unparsable or NULL stamps rank last; remaining ties take the row that is
    smallest in column order, NULL before text.
    """
    cols = [c for c in MASTER_COLUMNS if c in states.columns] + \
           [c for c in states.columns if c not in MASTER_COLUMNS]
    updated = parse_stamp(_optional(states, "updatedAt"))
    rest = [c for c in cols if c != "customer_id"]
    # The order key holds every column, so the smallest key is the row itself.
    row = F.struct(updated.isNull().alias("k0"), (-_epoch_micros(updated)).alias("k1"),
                   *[F.col(c).alias(f"c{i}") for i, c in enumerate(rest)])
    rows = _smallest_per_id(states.select("customer_id", row.alias("r")), states.count(), "r")
    return rows.select("customer_id", *[F.col(f"r.c{i}").alias(c) for i, c in enumerate(rest)])


def title_case_names(states: DataFrame) -> DataFrame:
    return states.select("customer_id", "name", title_case(F.col("name")).alias("name_title"))


def normalize_branch_no(states: DataFrame) -> DataFrame:
    raw = branch_text_column(states)
    return states.select("customer_id", raw.alias("brand"), normalize_branch_text(raw).alias("branch_no"))


def gender_lookup(first_names: DataFrame | None) -> DataFrame | None:
    """The first-name table as (token, label), checked small enough to broadcast."""
    if first_names is None:
        return None
    return bounded_broadcast(first_names.select(F.col("first_name").alias("__token"),
                                                F.col("gender").alias("__label")))


def with_predicted_gender(df: DataFrame, name_col: str, first_names: DataFrame | None,
                          rules: ScoreRules = ScoreRules(), out: str = "predicted_gender") -> DataFrame:
    """Add a gender guessed from a title word or the first name.

    'ms', 'mrs', 'miss' give female and 'mr' male; otherwise the first token is
    looked up, 'mostly_' labels fold into their base label and anything else,
    including a NULL or blank name, gives 'unknown'.
    """
    token = first_token(F.col(name_col))
    df = df.withColumn("__first", token)
    lookup = gender_lookup(first_names)
    if lookup is not None:
        df = df.join(lookup, F.col("__first") == F.col("__token"), "left").drop("__token")
        label = F.col("__label")
    else:
        label = F.lit(None).cast("string")
    guess = (F.when(F.col("__first").isin(*rules.female_titles), F.lit("female"))
              .when(F.col("__first").isin(*rules.male_titles), F.lit("male"))
              .when(label.isin("female", "mostly_female"), F.lit("female"))
              .when(label.isin("male", "mostly_male"), F.lit("male"))
              .otherwise(F.lit("unknown")))
    df = df.withColumn(out, guess).drop("__first")
    return df.drop("__label") if lookup is not None else df


def predict_gender(states: DataFrame, first_names: DataFrame | None, rules: ScoreRules = ScoreRules()) -> DataFrame:
    return with_predicted_gender(states.select("customer_id", "name"), "name", first_names, rules)


def library_gender(states: DataFrame, first_names: DataFrame) -> DataFrame:
    """The raw name-dictionary label of each master row's first name, without title rules.

    Labels are the six of the lookup table ('female', 'mostly_female', 'male',
    'mostly_male', 'andy', 'unknown'); a name not in the table is 'unknown'.
    """
    lookup = gender_lookup(first_names)
    df = states.select("customer_id", "name").withColumn("first_name", first_token(F.col("name")))
    return (df.join(lookup, F.col("first_name") == F.col("__token"), "left")
              .select("customer_id", "name", "first_name",
                      F.coalesce(F.col("__label"), F.lit("unknown")).alias("library_gender")))


def customer_age(states: DataFrame, as_of: dt.datetime) -> DataFrame:
    return states.select("customer_id", "dob", age_years(parse_dob(F.col("dob")), as_of).alias("age"))


def _loyalty_created(loyalty: DataFrame, size: int) -> DataFrame:
    """Earliest parsed enrolment stamp per loyalty account, in tasks that follow ``size``."""
    stamps = loyalty.select(F.col("account_no").alias("customer_id"), parse_stamp(F.col("createdAt")).alias("created_at"))
    return _smallest_per_id(stamps, size, "created_at")


def customer_profiles(states: DataFrame, loyalty: DataFrame | None, first_names: DataFrame | None,
                      params: RunParams) -> DataFrame:
    """One profile per known customer with cleaned name, gender, age, branch text and tenure.

    Test users are dropped before anything else.  A master id keeps its latest
    row, whose creation stamp is never patched from loyalty; an id known only to
    loyalty takes its earliest enrolment and has no demographics.
    """
    rules = params.rules
    as_of = params.as_of
    kept = exclude_test_users(states, rules)
    latest = dedup_customer_master(kept)
    master = latest.select(
        "customer_id",
        F.lit("master").alias("source"),
        title_case(F.col("name")).alias("name"),
        _optional(latest, "email").alias("email"),
        _optional(latest, "phone").alias("phone"),
        normalize_branch_text(branch_text_column(latest)).alias("branch_no"),
        F.col("name").alias("__raw_name"),
        age_years(parse_dob(_optional(latest, "dob")), as_of).alias("age"),
        parse_stamp(F.col("createdAt")).alias("created_at"))
    master = with_predicted_gender(master, "__raw_name", first_names, rules).drop("__raw_name")
    profiles = master
    if loyalty is not None:
        # Both sides are dealt alike, so the join moves neither again.
        size = states.count() + loyalty.count()
        known = _smallest_per_id(kept.select("customer_id", F.lit(True).alias("known")), size, "known")
        enrolled_only = _loyalty_created(loyalty, size).join(known, "customer_id", "left_anti")
        profiles = master.unionByName(enrolled_only.withColumn("source", F.lit("loyalty")),
                                      allowMissingColumns=True)
    return profiles.select(
        "customer_id", "source", "name", "email", "phone", "branch_no", "predicted_gender", "age",
        "created_at", whole_days(F.col("created_at"), ts_literal(as_of)).alias("loyalty_days"))


def customer_directory(states: DataFrame, loyalty: DataFrame | None, rules: ScoreRules = ScoreRules()) -> DataFrame:
    """Every known id with where it comes from and when it started."""
    latest = dedup_customer_master(exclude_test_users(states, rules))
    master = latest.select("customer_id", F.lit(True).alias("in_master"),
                           parse_stamp(F.col("createdAt")).alias("master_created"))
    if loyalty is None:
        return master.select("customer_id", "in_master", F.lit(False).alias("in_loyalty"),
                             F.lit("master").alias("source"), F.col("master_created").alias("created_at"))
    size = states.count() + loyalty.count()
    enrolled = _loyalty_created(loyalty, size).withColumn("in_loyalty", F.lit(True))
    both = deal(master, size, "customer_id").join(enrolled, "customer_id", "full")
    in_master = F.coalesce(F.col("in_master"), F.lit(False))
    return both.select(
        "customer_id", in_master.alias("in_master"),
        F.coalesce(F.col("in_loyalty"), F.lit(False)).alias("in_loyalty"),
        F.when(in_master, F.lit("master")).otherwise(F.lit("loyalty")).alias("source"),
        F.when(in_master, F.col("master_created")).otherwise(F.col("created_at")).alias("created_at"))


def first_row_customer_dedup(states: DataFrame, loyalty: DataFrame | None) -> DataFrame:
    """Keep the first row per customer in input order, master rows before loyalty rows.

    Input order is the order of file names, then of rows within a file, however
    Spark packs files into tasks; both tables must come straight from files.
    Loyalty rows carry only id and stamps; their other columns are NULL.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    master = states.select(
        "customer_id", F.col("name"), _optional(states, "dob").alias("dob"),
        branch_text_column(states).alias("branch_no"),
        F.col("createdAt"), _optional(states, "updatedAt").alias("updatedAt"),
        F.lit(0).alias("__src"), place.alias("__seq"))
    rows = master
    if loyalty is not None:
        enrolled = loyalty.select(
            F.col("account_no").alias("customer_id"), F.col("createdAt"),
            _optional(loyalty, "updatedAt").alias("updatedAt"),
            F.lit(1).alias("__src"), place.alias("__seq"))
        rows = master.unionByName(enrolled, allowMissingColumns=True)
    value_cols = ["name", "dob", "branch_no", "createdAt", "updatedAt"]
    picked = (rows.groupBy("customer_id")
                  .agg(F.min_by(F.struct(F.col("__src").alias("src"), *value_cols),
                                F.struct("__src", "__seq")).alias("r")))
    return picked.select(
        "customer_id",
        F.when(F.col("r.src") == 0, F.lit("master")).otherwise(F.lit("loyalty")).alias("source"),
        *[F.col(f"r.{c}").alias(c) for c in value_cols])


def infer_date_formats(states: DataFrame, loyalty: DataFrame | None) -> DataFrame:
    """Parse stamp columns with one layout per column, guessed from its values.

    For each of the master and loyalty ``createdAt`` and ``updatedAt`` columns
    the layout that most non-empty values follow is chosen (ties by layout
    name); every value of that column is then read with that layout only, so a
    value in another layout becomes NULL.  Returns one row per input row.
    """
    parts = [states.select(F.lit("master").alias("source"), "customer_id",
                           F.col("createdAt"), _optional(states, "updatedAt").alias("updatedAt"))]
    if loyalty is not None:
        parts.append(loyalty.select(F.lit("loyalty").alias("source"), F.col("account_no").alias("customer_id"),
                                    F.col("createdAt"), _optional(loyalty, "updatedAt").alias("updatedAt")))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    votes = (rows.select("source",
                         F.explode(F.array(
                             F.struct(F.lit("createdAt").alias("col"), stamp_layout(F.col("createdAt")).alias("layout")),
                             F.struct(F.lit("updatedAt").alias("col"), stamp_layout(F.col("updatedAt")).alias("layout")))
                         ).alias("v"))
                 .where(F.col("v.layout").isNotNull())
                 .groupBy("source", F.col("v.col").alias("col"), F.col("v.layout").alias("layout"))
                 .count())
    chosen = (votes.groupBy("source", "col")
                   .agg(F.min_by("layout", F.struct((-F.col("count")).alias("n"), F.col("layout"))).alias("layout")))
    layouts = chosen.groupBy("source").agg(
        F.max(F.when(F.col("col") == "createdAt", F.col("layout"))).alias("created_layout"),
        F.max(F.when(F.col("col") == "updatedAt", F.col("layout"))).alias("updated_layout"))
    # At most two sources, so the layout table is tiny by construction.
    rows = rows.join(F.broadcast(layouts), "source", "left")

    def read(col: str, layout: str) -> Column:
        return F.when(stamp_layout(F.col(col)) == F.col(layout), parse_stamp(F.col(col)))

    return rows.select("source", "customer_id", "createdAt", "updatedAt",
                       F.col("created_layout"), F.col("updated_layout"),
                       read("createdAt", "created_layout").alias("created_at"),
                       read("updatedAt", "updated_layout").alias("updated_at"))
