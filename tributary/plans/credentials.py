"""How widely each credential in stored documents is copied.

A credential that many owners hold is a sample value; one that a single owner holds may be live. What counts
is the value alone: whatever name a text gives it, and also where it stands without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import use_utc

DOCUMENTS = "repo_documents"
# Characters of names and values, and how long a value must be.
RUN = "[A-Za-z0-9+/_-]"
VALUE_CHARS = 20
# A name that tells of a secret, one = or : with nothing but quotes and blanks around it, and the value behind it.
# The value is only looked at, as it can itself be the name of the next one.
ASSIGNED = rf"""(?<!{RUN})(?={RUN}*?(?i:key|token|secret|password)){RUN}++[ \t'"]*+[=:][ \t'"]*+(?=({RUN}{{{VALUE_CHARS},}}+))"""


def credential_owners(documents: DataFrame) -> DataFrame:
    """For each assigned credential (SHA-256 of its value): documents, repositories and owners that hold the value.

    ``documents`` has text, repository and owner, a row per document. Each text is reduced to the digests of its
    long runs, of which one pass tells both who holds them and whether any text assigns them.
    Digests are counted by repository and owner first, so a sample value found everywhere is few rows.
    """
    def mixed(found):
        return F.array_distinct(F.filter(found, lambda run: run.rlike("[A-Za-z]") & run.rlike("[0-9]")))

    runs = mixed(F.regexp_extract_all("text", F.lit(f"{RUN}{{{VALUE_CHARS},}}"), F.lit(0)))
    assigned = mixed(F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(1)))

    def digests(values, is_assigned):
        return F.transform(values, lambda run: F.struct(F.unhex(F.sha2(run, 256)).alias("digest"), F.lit(is_assigned).alias("assigned")))

    held = documents.filter(F.col("text").isNotNull()).select("repository", "owner", F.inline(F.concat(
        digests(assigned, True), digests(F.array_except(runs, assigned), False))))
    held = held.groupBy("digest", "repository", "owner").agg(F.count(F.lit(1)).alias("n"), F.max("assigned").alias("assigned"))
    found = held.groupBy("digest").agg(F.sum("n").alias("documents"), F.countDistinct("repository").alias("repositories"),
                                       F.countDistinct("owner").alias("owners"), F.max("assigned").alias("assigned"))
    return found.filter("assigned").select(F.lower(F.hex("digest")).alias("digest"), "documents", "repositories", "owners")


def secret_ownership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents, repositories and owners that hold each credential of the stored documents."""
    use_utc(spark)
    return credential_owners(spark.read.parquet(f"{base_dir.rstrip('/')}/{DOCUMENTS}.parquet").select("text", "repository", "owner"))


SECRET_OWNERSHIP_SQL = r"""
WITH piece AS (
  SELECT doc_id, repository, owner, unnest(regexp_extract_all(text, '[A-Za-z0-9+/_-]+|[^A-Za-z0-9+/_-]+')) AS piece,
         generate_subscripts(regexp_extract_all(text, '[A-Za-z0-9+/_-]+|[^A-Za-z0-9+/_-]+'), 1) AS nr FROM repo_documents),
near AS (SELECT *, lag(piece) OVER w AS between, lag(piece, 2) OVER w AS name FROM piece WINDOW w AS (PARTITION BY doc_id ORDER BY nr)),
credential AS (
  SELECT DISTINCT piece FROM near
  WHERE length(piece) >= 20 AND regexp_matches(piece, '^[A-Za-z0-9+/_-]+$') AND regexp_matches(piece, '[A-Za-z]') AND regexp_matches(piece, '[0-9]')
    AND regexp_full_match(between, '[ \t''"]*[=:][ \t''"]*') AND regexp_matches(lower(name), 'key|token|secret|password'))
SELECT sha256(piece) AS digest, count(DISTINCT doc_id) AS documents, count(DISTINCT repository) AS repositories, count(DISTINCT owner) AS owners
FROM credential JOIN piece USING (piece) GROUP BY piece
"""
