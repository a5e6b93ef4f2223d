"""Result columns of the document queries against plain Python over the same small table; all texts are invented."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

from tests.llm.rows import ODD_TEXTS, documents, prose
from tributary.llm import byte_bpe, packing, repeated_passages, secret_scan, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def results(spark, scratch, query, texts):
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    out = {r["doc_id"]: r for r in query(spark, scratch).collect()}
    assert sorted(out) == list(range(1, len(texts) + 1))
    return [out[k] for k in sorted(out)]


def test_secrets(spark, scratch):
    # Made-up credentials.
    texts = [*ODD_TEXTS, 'é password = "hunter22" token:ab1', f"API_KEY:'x.y/z+1' AKIA{'Q7' * 8} AKIAABC {'0a' * 12} {'0a' * 11}", "Secret=" + "ab12" * 8]
    for text, row in zip(texts, results(spark, scratch, secret_scan.document_secrets, texts), strict=True):
        found = []
        for order, (kind, pattern, least) in enumerate([("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
                                                        ("access", "(AKIA[A-Z0-9]+)", 20), ("hex", "([0-9a-f]+)", 24)]):
            found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        kinds = Counter(kind for _, _, kind, _ in found)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert row["base_sha256"] == sha(listed) and set(filter(None, listed.split(","))) <= set(row["spans"].split(","))


def test_a_secret_is_one_string_under_any_name(spark):
    # A made-up credential.
    key = "QkfLmPxZtRvBnWcYhDsGaJeUoTiKqM7vXb2NzHr9"
    texts = [f"aws_secret_access_key={key}", f"AWS_KEY={key} x", f"see {key}", f"token: {key}."]
    found = secret_scan.scan_secrets(documents(spark, texts, list("abcd"))).collect()
    owners = {s["n_owners"] for r in found for s in r["spans"]}
    assert owners == {4} and {s["kind"] for r in found for s in r["spans"]} == {"assign"}  # a copied example is no bare secret
    assert secret_scan.secret_value("YWJj=ZGVm==") != "" and secret_scan.secret_value("abc==") == "abc=="


def test_tokens(spark, scratch):
    texts = [*ODD_TEXTS, prose(1), "don't 12'34 <|endoftext|>  x"]
    coder = byte_bpe.encoding(VOCABULARY)
    for text, row in zip(texts, results(spark, scratch, byte_bpe.token_digests, texts), strict=True):
        ids = coder.encode_ordinary(text or "")
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text or ""))


def test_repeated_passages(spark, scratch):
    shared, long = prose(5, 30), prose(6, 90)
    texts = [*ODD_TEXTS, f"{prose(1)} {shared} {prose(2)}", f"{shared}\n{prose(3)}", long, long, f"{prose(4, 10)} {long[40:]}", " ".join([prose(7, 7)] * 9)]
    seen, expected = set(), []
    for text in texts:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone.update(range(k, k + 20) if window in seen else ())
            seen.add(window)
        expected.append((len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone))))
    found = results(spark, scratch, repeated_passages.documents_without_repeats, texts)
    assert [(r["n_words"], r["n_removed"], r["kept_sha256"]) for r in found] == expected


def test_fingerprints(spark, scratch):
    texts = [*ODD_TEXTS, prose(1), prose(1).upper(), "Two words"]
    for text, row in zip(texts, results(spark, scratch, simhash.near_duplicate_documents, texts), strict=True):
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        hashes = [xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        assert row["fingerprint"] == f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_sequences_are_as_few_as_the_tokens_allow():
    rng = np.random.default_rng(3)
    counts = dict(Counter(np.minimum(rng.geometric(0.01, 4000), 256).tolist()))
    plan = packing.configurations(counts, 256)
    packed = Counter()
    for filled, copies in plan:
        assert copies > 0 and sum(length * n for length, n in filled) <= 256
        packed.update({length: n * copies for length, n in filled})
    tokens = sum(length * n for length, n in counts.items())
    assert packed == counts and sum(copies for _, copies in plan) <= -(-tokens // 256) + 1
    assert packing.configurations({}) == [] and packing.configurations({200: 3}, 256) == [(((200, 1),), 3)]
