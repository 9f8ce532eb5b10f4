"""Instalment schedules: choose one schedule per loan, flatten it, total it.

The schedule arrives as JSON text on every snapshot.  One text is chosen per
loan *before* parsing (partial aggregation keeps only one candidate per loan
and partition), so the expensive JSON work runs once per loan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditscope.functions.dates import iso_date_strict
from creditscope.functions.keys import schedule_key

SCHEDULE_COLUMNS = ["loan_id", "expected_due_date", "expected_total_payment", "expected_principal",
                    "expected_interest", "installment_number", "_schedule_id"]
SCHEDULE_TOTAL_COLUMNS = ["loan_id", "expected_principal_total", "expected_interest_total",
                          "expected_total_payment", "num_installments"]

_ITEM_FIELDS = "struct<due_date:string,payment_due:string,principal_due:string,interest_due:string>"


def pick_schedule(staged_snapshots: DataFrame) -> DataFrame:
    """Per loan_id the non-null schedule of the earliest month (ties: smallest text)."""
    return (staged_snapshots
            .filter(F.col("original_schedule").isNotNull())
            .groupBy("loan_id")
            .agg(F.min(F.struct("limit_month", "original_schedule")).alias("_pick"))
            .select("loan_id", F.col("_pick.original_schedule").alias("schedule_text")))


_JSON_BLANKS = " \t\r\n"
_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _is_json(text: Column) -> Column:
    """Whether a text is one complete JSON value (an object may repeat a key)."""
    inside = F.concat(F.lit('{"value":'), text, F.lit(',"after":1}'))
    return F.get_json_object(inside, "$.after").isNotNull()


def _starts_array(text: Column) -> Column:
    return F.ltrim(text, F.lit(_JSON_BLANKS)).startswith("[")


def _items(text: Column) -> Column:
    """Elements of a JSON array as structs of their raw text and whether they are objects.

    Elements are kept as text first, so that a non-object element or a number
    written as text does not null the whole array.  Unquoted like that, a text
    element that itself holds an object looks like one; only where a text may
    start so are the elements' types looked up.
    """
    elements = F.from_json(text, "array<string>")
    kinds = F.when(text.rlike(r'\\|"[ \t\r\n]*\{'), F.transform(
        F.from_json(text, "array<variant>"), lambda item: F.schema_of_variant(item).startswith("OBJECT")))
    looks = lambda item: F.ltrim(item, F.lit(_JSON_BLANKS)).startswith("{")
    # Zipped, both arrays are made once for each text; looked up by position, the types would be for each element.
    return F.zip_with(elements, F.coalesce(kinds, F.array().cast("array<boolean>")), lambda item, kind: F.struct(
        item.alias("item"), F.coalesce(kind, looks(item), F.lit(False)).alias("is_object")))


def _fields() -> list[Column]:
    """The parsed fields of an element ``f``: its due date and three amounts; NULL where they can't be read."""
    number = lambda c: F.when(F.col(c).rlike(_NUMBER), F.col(c).try_cast("double"))
    return [iso_date_strict(F.col("f.due_date")).alias("expected_due_date"), number("f.payment_due").alias("expected_total_payment"),
            number("f.principal_due").alias("expected_principal"), number("f.interest_due").alias("expected_interest")]


def _parsed(chosen: DataFrame, text: Column) -> DataFrame:
    """One row for each element of the arrays in ``text``, with its position and fields."""
    return (chosen.select("loan_id", F.posexplode(_items(text)).alias("pos", "element"))
            .withColumn("f", F.when(F.col("element.is_object"), F.from_json("element.item", _ITEM_FIELDS)))
            .select("loan_id", "pos", "element.is_object", *_fields()))


def flatten_schedules(staged_snapshots: DataFrame) -> DataFrame:
    """One row per instalment of each loan's chosen schedule, numbered by due date.

    A bare object, an empty array and invalid (for example truncated) JSON yield
    no rows, an element that is no object a row of NULLs.  Amounts are read from
    JSON numbers and from texts that hold a decimal number, nothing else.
    """
    text = F.col("schedule_text")
    rows = _parsed(pick_schedule(staged_snapshots), F.when(_starts_array(text) & _is_json(text), text))
    w = Window.partitionBy("loan_id").orderBy(F.col("expected_due_date").asc_nulls_first(), F.col("pos"))
    return (rows.withColumn("installment_number", F.row_number().over(w).cast("bigint"))
            .withColumn("_schedule_id", schedule_key("loan_id", "expected_due_date"))
            .select(*SCHEDULE_COLUMNS))


def schedule_totals(schedules: DataFrame) -> DataFrame:
    """Per loan: scheduled principal, interest and payment, and the number of instalment rows."""
    return (schedules.groupBy("loan_id")
            .agg(F.sum("expected_principal").alias("expected_principal_total"),
                 F.sum("expected_interest").alias("expected_interest_total"),
                 F.sum("expected_total_payment").alias("expected_total_payment"),
                 F.count(F.lit(1)).alias("num_installments"))
            .select(*SCHEDULE_TOTAL_COLUMNS))


def dated_schedule_totals(staged_snapshots: DataFrame) -> DataFrame:
    """``schedule_totals`` with the month of the snapshot that each loan's schedule comes from.

    A loan keeps the schedule of its earliest month, so the rows up to a month are the totals as of that month.
    """
    months = (staged_snapshots.filter(F.col("original_schedule").isNotNull())
              .groupBy("loan_id").agg(F.min("limit_month").alias("schedule_month")))
    return schedule_totals(flatten_schedules(staged_snapshots)).join(months, "loan_id")


def schedule_problems(staged_snapshots: DataFrame) -> DataFrame:
    """Loans whose chosen schedule cannot be fully read, with the first failing reason.

    Reasons in order: ``missing`` (no non-null schedule), ``invalid`` (not
    JSON), ``not_array``, ``empty``, ``bad_item`` (an element that is not an
    object or lacks a readable due date or amount).
    """
    loans = staged_snapshots.select("loan_id").distinct()
    chosen = pick_schedule(staged_snapshots)
    text = F.col("schedule_text")
    valid = _is_json(text)
    readable = F.col("is_object")
    for name in SCHEDULE_COLUMNS[1:5]:
        readable = readable & F.col(name).isNotNull()
    items = (_parsed(chosen, F.when(_starts_array(text), text)).groupBy("loan_id")
             .agg(F.count(F.lit(1)).alias("n_items"), F.bool_and(readable).alias("all_ok")))
    classified = (chosen.join(items, "loan_id", "left")
                  .select("loan_id",
                          F.when(~valid, "invalid")
                          .when(~_starts_array(text), "not_array")
                          .when(F.coalesce(F.col("n_items"), F.lit(0)) == 0, "empty")
                          .when(~F.col("all_ok"), "bad_item").alias("reason"),
                          F.length(text).cast("int").alias("schedule_chars")))
    missing = loans.join(chosen, "loan_id", "left_anti").select(
        "loan_id", F.lit("missing").alias("reason"), F.lit(None).cast("int").alias("schedule_chars"))
    return classified.filter(F.col("reason").isNotNull()).unionByName(missing)
