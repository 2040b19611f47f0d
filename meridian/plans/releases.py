"""Private releases of head counts that add up, and a budget that releases are charged to."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.hashing import discrete_laplace, encode_key, fresh_secret
from meridian.plans import census
from meridian.plans.runs import exclusive_run
from meridian.session import work_folder
from meridian.sinks.writers import with_retries, write_table
from meridian.sources.files import publish_text

# Known values of each attribute, as first value and number of values.
DOMAIN = {"married": (0, 2), "sex": (0, 2), "latino": (0, 2), "black": (0, 2), "asian": (0, 2), "age": (0, 96), "educ": (1, 16)}
LEVELS = (["everyone"], ["everyone", "married"], ["everyone", "married", "sex", "latino", "black", "asian"], ["everyone", *DOMAIN])


def consistent_private_counts(spark: SparkSession, folder: str, epsilon: float = 1.0, secret: str | None = None) -> DataFrame:
    """Private head counts from everyone down to single cells, in which every total equals the sum of its parts.

    Each level splits the people by more attributes and gets a quarter of
    ``epsilon``. ``private_cnt`` is the table of consistent counts nearest to the noisy
    ones, found in two passes over the levels: upwards, each count is averaged with
    the sum of its parts by their variances; downwards, what then is missing is
    spread over the parts. People with other values than those of ``DOMAIN`` are left
    out, and all its combinations appear. The secret is as sensitive as the data.
    """
    secret = secret or fresh_secret()
    dims = list(DOMAIN)
    known = [F.col(c).between(low, low + n - 1) for c, (low, n) in DOMAIN.items()]
    people = census.load_people(spark, folder)
    for condition in known:
        people = people.where(condition)
    step = _parts([], dims)
    cells, columns = spark.range(step), []
    for c, (low, n) in DOMAIN.items():
        step //= n
        columns.append((F.floor(F.col("id") / step) % n + low).cast("int").alias(c))
    cells = cells.select(*columns).join(people.groupBy(*dims).agg(F.count("*").alias("n")), dims, "left").fillna(0, ["n"]).withColumn("everyone", F.lit(0))

    # Upwards. All counts of a level have the same variance, in units of one noisy count's.
    levels, variance, finer, path = {}, 1.0, None, work_folder(spark, "consistent-counts")
    for level in range(len(LEVELS) - 1, -1, -1):
        split = LEVELS[level]
        noise = discrete_laplace(secret, encode_key([F.lit(level), *split]), len(LEVELS) / epsilon)
        if finer is None:
            rows = cells.withColumn("noisy", F.col("n") + noise).withColumn("best", F.col("noisy").cast("double"))
        else:
            rows = finer.groupBy(*split).agg(F.sum("n").alias("n"), F.sum("best").alias("parts"), F.count("*").alias("size"))
            apart = F.col("size") * F.lit(variance)
            rows = rows.withColumn("noisy", F.col("n") + noise).withColumn("best", (F.col("noisy") * apart + F.col("parts")) / (apart + 1))
            fan = _parts(split, LEVELS[level + 1]) * variance
            variance = fan / (fan + 1)
        write_table(rows, f"{path}/{level}")
        finer = levels[level] = spark.read.parquet(f"{path}/{level}")

    # Downwards.
    result, above = None, None
    for level, split in enumerate(LEVELS):
        rows = levels[level].withColumn("cnt", F.col("best"))
        if above is not None:
            missing = above.select(*LEVELS[level - 1], ((F.col("cnt") - F.col("parts")) / F.col("size")).alias("missing"))
            rows = rows.join(missing, LEVELS[level - 1]).withColumn("cnt", F.col("best") + F.col("missing")).drop("missing")
        above = rows
        shown = [F.col(c) if c in split else F.lit(None).cast("int").alias(c) for c in ("married", "sex", "latino", "black", "asian", "age", "educ")]
        found = rows.select(F.lit(level).alias("level"), *shown, F.col("noisy").alias("noisy_cnt"), F.col("cnt").alias("private_cnt"))
        result = found if result is None else result.unionByName(found)
    return result


def _parts(split: Sequence[str], finer: Sequence[str]) -> int:
    """How many parts each count has on the next level."""
    parts = 1
    for c in finer:
        if c not in split:
            parts *= DOMAIN[c][1]
    return parts


# --- the budget ---------------------------------------------------------------

RELEASES: dict[str, Callable[..., DataFrame]] = {
    "private_counts_protected": census.private_counts_protected,
    "private_income_report": census.private_income_report,
}
DEFAULT_REQUESTS = (("private_counts_protected", "1.0"), ("private_income_report", "1.0"), ("private_counts_protected", "1.0"), ("private_income_report", "0.5"))


class Charge(NamedTuple):
    """What was decided on a request: its noise secret makes a retry publish the same rows."""

    request: str
    epsilon: str
    granted: bool
    spent: str
    secret: str


def charge(spark: SparkSession, account: str, request: str, epsilon: Decimal, budget: Decimal) -> Charge:
    """Charges a request to the account, unless that exceeds the budget; one known already keeps its decision.

    Jobs take turns, and each entry is put in place by one rename, so two jobs never
    overspend together. The account holds noise secrets: keep it as safe as the data.
    """

    def decide() -> Charge:
        with exclusive_run(spark, f"{account}/lock", abandoned_minutes=10):
            entries = f"{account}/entries"
            publish_text(spark, f"{entries}/000000", "")  # so that there is something to read
            texts = spark.read.text(entries, wholetext=True).where("value != ''").collect()  # one a request
            charges = [Charge(**json.loads(text.value)) for text in texts]
            for known in charges:
                if known.request == request:
                    return known
            spent = sum((Decimal(c.epsilon) for c in charges if c.granted), Decimal(0))
            granted = epsilon > 0 and spent + epsilon <= budget
            new = Charge(request, str(epsilon), granted, str(spent + epsilon if granted else spent), fresh_secret())
            publish_text(spark, f"{entries}/{len(charges) + 1:06d}", json.dumps(new._asdict()))
            return new

    return with_retries(decide, retries=20)


def charged_releases(
    spark: SparkSession, folder: str, account: str, output_root: str, requests: Sequence[tuple[str, str]] = DEFAULT_REQUESTS, budget: str = "2.5"
) -> DataFrame:
    """Decides the requests (release and epsilon) in order and writes the granted ones to ``<output_root>/request=<number>``.

    A request is known by its number and content. A refused one spends nothing, so a smaller one may still follow.
    """
    rows = []
    for number, (release, epsilon) in enumerate(requests, 1):
        if release not in RELEASES:
            raise ValueError(f"no release is called {release!r}")
        decision = charge(spark, account, f"{number}:{release}:{epsilon}", Decimal(epsilon), Decimal(budget))
        published = None
        if decision.granted:
            path = f"{output_root}/request={number}"
            write_table(RELEASES[release](spark, folder, epsilon=float(epsilon), secret=decision.secret), path)
            published = spark.read.parquet(path).count()
        rows.append((number, release, Decimal(epsilon), decision.granted, Decimal(decision.spent), published))
    return spark.createDataFrame(rows, "request int, release string, epsilon decimal(9,4), granted boolean, spent decimal(9,4), published_rows long")


def private_release_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Four releases of the people table against a new account with a budget of 2.5."""
    root = work_folder(spark, "ledger")
    return charged_releases(spark, folder, f"{root}/account", f"{root}/releases")
