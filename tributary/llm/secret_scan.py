"""Secret scan that tells live-looking credentials from widely copied examples.

Texts are searched for credential-like strings; a corpus-wide table then counts in how many
repositories and by how many owners each string occurs. A string that several owners hold is an
example that was copied around; one that a single owner holds looks live. Strings without a
telling context are reported only if they look live, which the corpus alone can decide.
Only digests of the strings are shuffled and stored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import broadcast_if_small, join_groups, map_batches, numbered, read_table, scratch, stored, unused_name

# Kinds of spans, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "bare")

# A value given to a telling name, an access key id, a long lower-case hexadecimal string.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
ASSIGNED_CHARS = 6

# A bare string has upper and lower case letters and digits, and this many bits of entropy a character.
BARE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}")
BARE_ENTROPY = 3.5

# The name that an assignment without blanks puts before a bare string.
NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_-]*=(?=[^=])")

# A string held by this many owners is a copied example.
EXAMPLE_OWNERS = 3

SPAN = "struct<kind:string,start:int,end:int,digest:binary>"


def looks_random(value: str) -> bool:
    counts = Counter(value)
    entropy = sum(n * math.log2(len(value) / n) for n in counts.values()) / len(value)
    return (entropy >= BARE_ENTROPY and any(c.isdigit() for c in value)
            and any(c.islower() for c in value) and any(c.isupper() for c in value))


def secret_value(found: str) -> str:
    """What a string is known by wherever it stands: without the name it is assigned to and the full stop behind it."""
    return NAME.sub("", found, count=1).rstrip(".") if NAME.match(found) else found.rstrip(".")


def find_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and secret value of each candidate; positions are code points, the end exclusive."""
    found = [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    taken = [x[1:3] for x in found]
    found += [("bare", *m.span(), m[0]) for m in BARE.finditer(text)
              if looks_random(m[0]) and all(m.end() <= start or end <= m.start() for start, end in taken)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """doc_id, repository, owner and candidate spans of every document, values replaced by their SHA-256."""
    def scan_batches(batches):
        for batch in batches:
            spans = [[{"kind": kind, "start": start, "end": end, "digest": hashlib.sha256(secret_value(value).encode()).digest()}
                      for kind, start, end, value in find_spans(text or "")] for text in batch["text"].to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("digest", pa.binary())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["repository"], batch["owner"], pa.array(spans, kind)],
                                             ["doc_id", "repository", "owner", "spans"])

    chosen = docs.select("doc_id", "text", F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"))
    return map_batches(chosen, scan_batches, f"doc_id bigint, repository string, owner string, spans array<{SPAN}>")


def ownership(found: DataFrame) -> DataFrame:
    """For each digest in ``found`` (digest, repository, owner): occurrences, repositories and owners."""
    # Summed by repository and owner first, so that a digest which half the corpus holds is few rows.
    held = found.groupBy("digest", "repository", "owner").agg(F.count("*").alias("n"))
    return held.groupBy("digest").agg(F.sum("n").alias("n_found"), F.countDistinct("repository").alias("n_repositories"),
                                      F.countDistinct("owner").alias("n_owners"))


def scan_secrets(docs: DataFrame, repository: str = "source", owner: str = "source") -> DataFrame:
    """doc_id and ``spans`` (kind, start, end, digest, n_repositories, n_owners, live), ordered, per document.

    Spans of the kinds assign, access and hex are all reported, with ``live`` false for copied
    examples; bare strings are reported if live. Each row is one document, also where doc_id is
    null or repeats. A null or empty text has no spans. Null owners and repositories don't count,
    so a string found only there looks live.
    """
    scanned = stored(candidates(docs, repository, owner).withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    found = stored(scanned.select("row", "repository", "owner", F.inline("spans")), "secret-spans")
    judged = join_groups(found, ownership(found), "digest", "n_found").withColumn("live", F.col("n_owners") < EXAMPLE_OWNERS)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", "kind", "digest", "n_repositories", "n_owners", "live")
    by_row = (judged.where("live OR kind <> 'bare'").groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans")))
    none = F.array().cast(by_row.schema["spans"].dataType)
    return scanned.select("row", "doc_id").join(by_row, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def redact(docs: DataFrame, repository: str = "source", owner: str = "source", mark: str = "[secret]",
           examples: bool = False) -> DataFrame:
    """``docs`` with every live-looking span replaced by ``mark``; copied examples and all else stay.

    With ``examples``, assigned values, access keys and hexadecimal strings are replaced however many
    owners hold them: in a corpus with near copies, a real credential is copied with its document.
    ``n_chars``, if there is such a column, follows the new text. Each row is one document, also
    where doc_id is null or repeats.
    """
    rows, row = numbered(docs)
    between, change = unused_name(docs, "between"), unused_name(docs, "change")

    def cut_batches(batches):
        """What stays between the spans (start, length), and by how much the text's length changes."""
        for batch in batches:
            kept, changes = [], []
            for spans in batch["spans"].to_pylist():
                at, parts, removed = 0, [], 0
                for span in spans:
                    if span["start"] >= at:
                        parts.append({"at": at, "n": span["start"] - at})
                        removed += span["end"] - span["start"]
                        at = span["end"]
                    elif span["end"] > at:  # overlapping spans leave one mark
                        removed += span["end"] - at
                        at = span["end"]
                kept.append([*parts, {"at": at, "n": 2**31 - 1 - at}])
                changes.append(len(mark) * len(parts) - removed)
            part = pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch[row], pa.array(kept, part), pa.array(changes, pa.int64())], [row, between, change])

    live = F.transform(F.filter("spans", lambda s: s["live"] | F.lit(examples)), lambda s: F.struct(s["start"], s["end"]))
    with scratch(docs.sparkSession):
        texts = rows.select(F.col(row).alias("doc_id"), "text", F.col(repository).alias("repository"), F.col(owner).alias("owner"))
        spans = scan_secrets(texts, "repository", "owner").select(F.col("doc_id").alias(row), live.alias("spans")).where(F.size("spans") > 0)
        cuts = stored(map_batches(spans, cut_batches, f"`{row}` bigint, `{between}` array<struct<at:int,n:int>>, `{change}` bigint"), "cuts", lasting=True)
    text = F.array_join(F.transform(between, lambda part: F.substring("text", part["at"] + 1, part["n"])), mark)
    columns = {"text": F.when(F.isnull(between), F.col("text")).otherwise(text)}
    if "n_chars" in docs.columns:
        length = (F.char_length("text") + F.col(change)).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.isnull(between), F.col("n_chars")).otherwise(length)
    return rows.join(broadcast_if_small(cuts, f"size(`{between}`)"), row, "left").withColumns(columns).select(*docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans as text, and how many look live."""
    spans = scan_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "bare")
    listed = lambda chosen: F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return spans.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("bigint").alias("n_live"))
