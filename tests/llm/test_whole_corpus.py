"""The manifest, the filter audit and the removal of repeats against plain versions, on made-up rows."""

import random
import re
from hashlib import sha256
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airtime.llm import filter_audit, manifest, repeated_text

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, node string, id string, part string"


def made_up_docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, n, 7, "x", "y", "z") for i, t, lang, source, n in rows], DOCS)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and the siblings before and after each leaf level by level."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, p in enumerate(place):
            first = p - p % 3
            paths[k].append(("".join(nodes[first:p]), "".join(nodes[p + 1:first + 3])))
            place[k] = p // 3
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def test_manifest_equals_a_plain_tree(spark):
    rng = random.Random(3)
    sizes = {None: 1, "": 2, "b": 760, "é": 9, "a": 30}
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            number += rng.randrange(1, 4)
            rows.append((number, rng.choice([None, "", "two\nlines", f"text {number} 漢字"]), rng.choice([None, "en"]), source, rng.choice([None, number])))
    docs = made_up_docs(spark, rng.sample(rows, len(rows))).withColumn("received", F.translate("text", "\n", ""))
    found = {r.doc_id: tuple(r)[1:] for r in manifest.verify(docs, {"text": "received"}).collect()}
    assert len(found) == len(rows)

    def leaf(i, text, lang, source, n):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)))

    groups = [[r for r in rows if r[3] == s] for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))]
    trees = [tree([leaf(*r) for r in g]) for g in groups]
    root, tops = tree([t[0] for t in trees])
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            node = leaf(row[0], row[1] and row[1].replace("\n", ""), *row[2:])
            for before, after in path + top:
                node = digest(before, node, after)
            assert found[row[0]] == (leaf(*row), subroot, root, digest(*(b + a for b, a in path + top)), node, node == root)


def test_manifest_of_odd_rows(spark):
    rows = [(None, "no id", None, "a", 1), (1, "same row", "en", "a", 1), (1, "same row", "en", "a", 1), (1, "same id", "en", "a", 1), (2, None, None, None, None)]
    found = manifest.verify(made_up_docs(spark, rows)).collect()
    assert len(found) == 5 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    lone = manifest.verify(made_up_docs(spark, rows[:1])).first()
    assert lone.leaf == lone.subroot == lone.root == lone.folded_root and lone.proof_sha256 == digest()
    assert manifest.verify(made_up_docs(spark, [])).collect() == []


def plain_audit(rows, labels):
    """Every order of the filters, applied one after the other."""
    seen, parts = set(), {}
    for i, text, lang, *_ in sorted(rows):
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        parts.setdefault(lang or "", []).append(({k for k, v in fails.items() if v}, *labels.get(i, (0, 0))))
    out = {}
    for part, docs in parts.items():
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                shares[name] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), sum(name in d[0] for d in docs) - len(gone), sum(d[0] == {name} for d in docs),
                                                   sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for key in out:
            if key[0] == part:
                out[key].append(shares[key[1][key[2] - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_filter_audit_equals_filters_applied_in_order(spark):
    rng = random.Random(8)
    texts = [None, "", " \t\n", "word " * 120, "\x0b".join(f"w{k}" for k in range(130)), "\x1c\x85 ".join(f"W{k}|" for k in range(130)), "ABC def", "é" * 9]
    texts += [" ".join(rng.choice(["x", "Yy", "$"]) + str(rng.randrange(200)) for _ in range(rng.randrange(80, 160))) for _ in range(12)]
    rows = [(i, rng.choice(texts), rng.choice(["en", "fr", None, ""]), "s", 0) for i in range(150)]
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, 150, 3)}
    marked = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(999, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(made_up_docs(spark, rng.sample(rows, len(rows))), marked)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == plain_audit(rows, labels)
    assert filter_audit.audit_filters(made_up_docs(spark, []), marked).collect() == []


def test_filter_audit_counts_rows_with_one_id_or_none(spark):
    rows = [(1, "same", "en", "s", 0), (1, "same", "en", "s", 0), (2, "same", "en", "s", 0), (None, "other", "en", "s", 0), (3, "other", "en", "s", 0)]
    labels = spark.createDataFrame([(2, 0, None), (2, 1, 1)], "doc_id long, quality int, toxic int")
    first = filter_audit.audit_filters(made_up_docs(spark, rows), labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (3, 2, 1, 1)


def plain_removal(texts, least=100):
    """Kept bytes and removed runs of each text, by a set of all strings seen so far."""
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - least + 1):
            string = data[k:k + least]
            if string in seen:
                gone[k:k + least] = [True] * least
            seen.add(string)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), runs, bytes(c for c, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("bucket_bytes", [1 << 24, 6_000])
def test_removal_equals_a_set_of_all_strings(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(bucket_bytes)
    passages = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (90, 99, 100, 101, 130, 400, 900)] + ["licence " * 40, "x" * 300]
    texts = {i: "".join(rng.choice([rng.choice(passages), "".join(rng.choice("uvwxyz 漢") for _ in range(rng.randrange(60)))]) for _ in range(rng.randrange(6))) for i in range(120)}
    texts |= {200: None, 201: "", 202: texts[5], 203: texts[5][1:], 204: "ab" * 400}
    rows = [(i, t, "en", "s", 0) for i, t in texts.items()]
    found = repeated_text.remove_repeats(made_up_docs(spark, rng.sample(rows, len(rows))).repartition(5)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_runs, bytes(r.kept)) for r in found} == plain_removal(texts)


def test_removal_in_parts_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "PART_BYTES", 1_000)
    rng = random.Random(6)
    long = "".join(rng.choice("abc ") for _ in range(5_000))
    texts = {1: long, 2: long[700:3_300], 3: "y" + long[1_500:]}
    data, offsets = repeated_text.utf8(pa.array(list(texts.values())))
    strings = repeated_text.choose_suffixes(data, offsets, 100)
    assert strings["n"].sum() == sum(len(t) - 99 for t in texts.values())
    found = repeated_text.remove_repeats(made_up_docs(spark, [(i, t, "en", "s", 0) for i, t in texts.items()])).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_runs, bytes(r.kept)) for r in found} == plain_removal(texts)


def test_removal_of_odd_rows(spark):
    text = "".join(chr(97 + k * k % 26) + str(k) for k in range(80))
    rows = [(1, text, "en", "s", 0), (1, text, "en", "s", 0), (None, text, "en", "s", 0), (2, "", "en", "s", 0)]
    found = sorted((str(r.doc_id), r.n_removed) for r in repeated_text.remove_repeats(made_up_docs(spark, rows)).collect())
    assert found == [("1", 0), ("1", 0), ("2", 0), ("None", len(text))]
    assert repeated_text.remove_repeats(made_up_docs(spark, [])).collect() == []
    with pytest.raises(ValueError):
        repeated_text.remove_repeats(made_up_docs(spark, rows), 20)
