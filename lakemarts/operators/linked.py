"""All seven source tables, generated at any size with references that fit together.

Rows are numbered from 0. A row's key is its number put through a permutation that the seed
chooses, so keys are unique, and a row that refers to another one works out that one's key, and
also its amount or date, from its number alone. So no table is joined with, or waits for, another
one, and any part of a table can be generated again on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.operators import synthetic
from lakemarts.operators.quality import PROFILED
from lakemarts.operators.records import union_all
from lakemarts.operators.synthetic import choice, draw, handle, person, randint, uniform, weighted
from lakemarts.schemas import SOURCES

# Rounds of the permutation; four mix the numbers well.
ROUNDS = 4

# Of ten parents, so many may have rows that refer to them, if that is enough for all rows.
PARENTS_IN_TEN = 8

DAY = 86_400
START = 1_704_067_200  # 2024-01-01 in UTC, in seconds

TREATMENTS = ["Cataract surgery", "Dialysis session", "Skin biopsy", "Hip replacement", "Sleep study",
              "Allergy testing", "Wound care", "Blood transfusion"]
OCCUPATIONS = ["Employee", "Freelancer", "Farmer", "Pensioner"]
PRAISE = ["great", "excellent", "reliable", "amazing", "perfect"]
BLAME = ["terrible", "slow", "broken", "useless", "disappointing"]
TOPICS = ["delivery", "packaging", "support", "price", "app", "refund", "warranty", "store", "update", "menu",
          "sizing", "battery", "website", "invoice", "colour", "staff", "courier", "manual", "discount", "queue"]


def scrambled(number: Column, size: int, seed: int, name: str) -> Column:
    """A positive key for each ``number`` from 0 to ``size`` - 1, no two the same (a Feistel network)."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    low = F.lit((1 << half) - 1).cast("long")
    left, right = F.shiftright(number, half), number.bitwiseAND(low)
    for turn in range(ROUNDS):
        mixed = F.xxhash64(F.lit(seed).cast("long"), F.lit(name), F.lit(turn), right).bitwiseAND(low)
        left, right = right, left.bitwiseXOR(mixed)
    return F.shiftleft(left, half).bitwiseOR(right) + 1


def parent_number(number: Column, rows: int, parents: int, hot_one_in: int, first: int = 0) -> Column:
    """The number of the parent that row ``number`` of ``rows`` refers to.

    One row in ``hot_one_in``, rounded up, refers to parent ``first``. The others are dealt evenly over
    so many parents that none has more than that. With fewer parents than ``hot_one_in``, rows are
    dealt evenly over all.
    """
    if hot_one_in < 1:
        raise ValueError("hot_one_in must be 1 or more")
    if rows and not parents:
        raise ValueError("rows can't refer to an empty table")
    hot_one_in = max(1, min(hot_one_in, parents))
    hot = max(1, -(-rows // hot_one_in))
    others = max(1, -(-(rows - hot) // hot), (parents - 1) * PARENTS_IN_TEN // 10)
    before = F.call_function("div", number, F.lit(hot_one_in)) + 1  # hot rows up to this one
    place = F.when(number % hot_one_in == 0, F.lit(0)).otherwise(1 + (number - before) % others)
    return ((first + place) % max(1, parents)).cast("long")


def _moment(seconds: Column) -> Column:
    return F.timestamp_seconds(F.lit(START) + seconds)


def _date(days: Column) -> Column:
    return F.date_add(F.to_date(F.lit(synthetic.BASE_DATE)), days.cast("int"))


def _mostly(seed: int, name: str, row: Column, share: float, value: Column) -> Column:
    """``value`` in that share of rows, else null."""
    return F.when(draw(seed, name + ".given", row) < share, value)


def linked_sources(
    spark: SparkSession, sizes: dict[str, int], seed: int = 42, hot_one_in: int = 10, partitions: int | None = None
) -> dict[str, DataFrame]:
    """The seven source tables with ``sizes`` rows, in their declared columns and types.

    Keys are unique and never null, and every reference has its parent. In each reference column one
    row in ``hot_one_in`` refers to the same parent; loans and credit history have different ones, or
    their join would grow with the square of the tables. Rows depend on the seed and the sizes, not
    on the partitions.
    """
    n = F.col("id")

    def key(table: str, number: Column = n) -> Column:
        return scrambled(number, sizes[table], seed, table)

    # What claims take from their bill, and loans and reports from their applicant.
    def bill(number: Column) -> dict[str, Column]:
        return {
            "insurer": _mostly(seed, "bill.insurer", number, 0.92, choice(seed, "bill.insurer", number, synthetic.INSURERS)),
            "bill_amount": uniform(seed, "bill.amount", number, 500, 250_000, 2),
            "day": randint(seed, "bill.day", number, 0, 335),
        }

    def joined_on(number: Column) -> Column:
        return randint(seed, "applicant.day", number, 0, 300)

    def medicines() -> dict[str, Column]:
        return {
            "medicine_id": key("medicines"),
            "medicine_name": choice(seed, "medicine", n, synthetic.MEDICINES),
            "category": choice(seed, "medicine.category", n, synthetic.DRUG_CLASSES),
            "branch": choice(seed, "medicine.branch", n, synthetic.PHARMACY_BRANCHES),
            "supplier": choice(seed, "medicine.supplier", n, synthetic.PHARMA_SUPPLIERS),
            "stock_quantity": randint(seed, "medicine.stock", n, 0, 1000),
            "unit_price": uniform(seed, "medicine.price", n, 5, 800, 2),
            "expiry_date": _date(randint(seed, "medicine.expiry", n, -90, 730)),
            "updated_at": _moment(randint(seed, "medicine.updated", n, 0, 365 * DAY)),
        }

    def hospital_bills() -> dict[str, Column]:
        own = bill(n)
        return {
            "bill_id": key("hospital_bills"),
            "patient_name": person(seed, "patient", n),
            "treatment": choice(seed, "treatment", n, TREATMENTS),
            "department": choice(seed, "department", n, synthetic.DEPARTMENTS),
            "hospital": choice(seed, "hospital", n, synthetic.HOSPITALS),
            "insurer": own["insurer"],
            "bill_amount": own["bill_amount"],
            "bill_date": _date(own["day"]),
        }

    def insurance_claims() -> dict[str, Column]:
        parent = parent_number(n, sizes["insurance_claims"], sizes["hospital_bills"], hot_one_in)
        billed = bill(parent)
        submitted = billed["day"] * DAY + randint(seed, "claim.submitted", n, 0, 30 * DAY)
        late = F.when(draw(seed, "claim.late", n) < 0.03, randint(seed, "claim.days", n, 2, 20) * DAY).otherwise(0)
        return {
            "claim_id": key("insurance_claims"),
            "bill_id": key("hospital_bills", parent),
            "insurer": billed["insurer"],
            "claimed_amount": F.bround(billed["bill_amount"] * uniform(seed, "claim.share", n, 0.3, 1), 2),
            "claim_status": weighted(seed, "claim.status", n, ["APPROVED", "SUBMITTED", "PARTIAL", "REJECTED"], [6, 2, 1, 1]),
            "submitted_at": _moment(submitted),
            "received_at": _moment(submitted + late + randint(seed, "claim.received", n, 0, 3600)),
        }

    def loan_applicants() -> dict[str, Column]:
        return {
            "applicant_id": key("loan_applicants"),
            "applicant_name": person(seed, "applicant", n),
            "income": randint(seed, "income", n, 120_000, 5_000_000),
            "credit_score": _mostly(seed, "credit_score", n, 0.98, randint(seed, "credit_score", n, 300, 900)),
            "state": choice(seed, "state", n, synthetic.STATES),
            "employment_type": choice(seed, "occupation", n, OCCUPATIONS),
            "created_at": _moment(joined_on(n) * DAY + randint(seed, "applicant.second", n, 0, DAY - 1)),
        }

    def loan_details() -> dict[str, Column]:
        parent = parent_number(n, sizes["loan_details"], sizes["loan_applicants"], hot_one_in)
        return {
            "loan_id": key("loan_details"),
            "applicant_id": key("loan_applicants", parent),
            "loan_amount": randint(seed, "loan.amount", n, 50, 5000) * 1000,
            "loan_purpose": choice(seed, "loan.purpose", n, synthetic.LOAN_PURPOSES),
            "tenure_months": choice(seed, "loan.tenure", n, synthetic.TENURES),
            "bank": choice(seed, "loan.bank", n, synthetic.BANKS),
            "applied_on": _date(joined_on(parent) + randint(seed, "loan.day", n, 0, 60)),
        }

    def loan_history() -> dict[str, Column]:
        applicants = sizes["loan_applicants"]
        parent = parent_number(n, sizes["loan_history"], applicants, hot_one_in, first=applicants // 2)
        return {
            "applicant_id": key("loan_applicants", parent),
            "previous_defaults": weighted(seed, "defaults", n, [0, 1, 2, 3], [80, 12, 5, 3]),
            "missed_payments": randint(seed, "missed", n, 0, 12),
            "reported_on": _date(joined_on(parent) + randint(seed, "report.day", n, 0, 60)),
        }

    def social_posts() -> dict[str, Column]:
        mood = weighted(seed, "mood", n, ["POSITIVE", "NEGATIVE", "NEUTRAL"], [4, 3, 3])
        opinion = (
            F.when(mood == "POSITIVE", choice(seed, "praise", n, PRAISE))
            .when(mood == "NEGATIVE", choice(seed, "blame", n, BLAME))
            .otherwise("as expected")
        )
        brand = choice(seed, "brand", n, synthetic.POST_BRANDS)
        topics = [choice(seed, f"topic{i}", n, TOPICS) for i in range(8)]
        posted = randint(seed, "posted", n, 0, 365 * DAY)
        return {
            "post_id": key("social_posts"),
            "brand": brand,
            "platform": choice(seed, "platform", n, synthetic.PLATFORMS),
            "city": _mostly(seed, "city", n, 0.97, choice(seed, "city", n, synthetic.CITIES)),
            "user_name": handle(seed, "user", n),
            "post_text": _mostly(seed, "text", n, 0.88, F.concat_ws(" ", brand, F.lit("was"), opinion, F.lit("about"), *topics)),
            "posted_at": _moment(posted),
            "ingested_at": _moment(posted + randint(seed, "ingested", n, 0, 900)),
            "annotated_sentiment": _mostly(seed, "annotated", n, 0.06, mood),
        }

    made = [medicines, hospital_bills, insurance_claims, loan_applicants, loan_details, loan_history, social_posts]
    tables = {}
    for table in made:
        name = table.__name__
        columns = table()
        tables[name] = spark.range(0, sizes[name], 1, partitions).select(
            *[columns[f.name].cast(f.dataType).alias(f.name) for f in SOURCES[name].fields]
        )
    return tables


def reference_groups(tables: dict[str, DataFrame]) -> DataFrame:
    """How the rows of each key and reference column spread over its values.

    Returns ``(column_name, records, unmatched, largest_group)``: all rows, those whose reference has
    no parent (null for keys), and those that share the commonest value.
    """

    def one(table: str, column: str, parent: str | None, parent_key: str | None) -> DataFrame:
        groups = tables[table].groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
        unmatched = F.lit(None)
        if parent:
            known = tables[parent].select(F.col(parent_key).alias("_value")).distinct().withColumn("_known", F.lit(True))
            groups = groups.join(known, "_value", "left")
            unmatched = F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))), F.lit(0))
        return groups.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("records"),
            unmatched.cast("long").alias("unmatched"),
            F.coalesce(F.max("_rows"), F.lit(0)).alias("largest_group"),
        ).select(F.lit(f"{table}.{column}").alias("column_name"), "*")

    return union_all([one(*profiled) for profiled in PROFILED])
