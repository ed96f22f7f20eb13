"""Corpus operators against brute-force versions, and on odd rows.

All texts here are made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm import exact_dedup, language_model, mixing, near_duplicates, packing, personal_data, quality_rules, sharding, toxicity, warc
from eventflow.llm.components import components
from eventflow.llm.tokens import TokenIds

SPACE = r"[\x20\x09-\x0D]"
SCHEMA = "doc_id long, text string, lang string, source string, key int, size int, id string, doc string, place int, words string"
SYLLABLES = "ka lo mi ne ru sa te vo zi pu dar fen gil".split()


def prose(seed: int, n: int) -> str:
    chance = random.Random(seed)
    words = ["".join(chance.choices(SYLLABLES, k=chance.randint(1, 3))) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))


def edited(text: str, seed: int, edits: int) -> str:
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), edits):
        words[i] = f"new{i}"
    return " ".join(words)


def documents() -> list[tuple]:
    texts = [prose(i, 40 + 12 * i) for i in range(25)]
    texts += [texts[3], texts[3] + " \n", texts[4].replace(" ", "\n"), edited(texts[20], 1, 2), edited(texts[21], 2, 1), edited(texts[22], 3, 90)]
    texts += [None, "", " \t\n", "one", "x" * 50_000, "\n".join(["the same line"] * 40), prose(99, 20_000), "ab$$$ cd### " * 80]
    texts += ["mail a.b@ex.org and 10.0.0.1, 300.1.1.1", "call +1 (555) 010-9999 or 4111 1111 1111 1111 🙂 x@y.z", "é" * 10 + " +49 30 1234567", "one text<|endoftext|> another <|endoftext|"]
    rows = [(i, t, ("en", "de", None)[i % 3], (None, "b", "a")[i % 3], 1, 2, "i", "d", 3, "w") for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, texts[7], None, None, 1, 2, "i", "d", 3, "w")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_quality_counts(docs):
    texts = {r[0]: r[1] or "" for r in documents()}
    for r in quality_rules.judged(docs).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.sub(SPACE, "", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)


def test_exact_copies(docs):
    rows = documents()
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(SPACE, "", r[1] or "")].append(r)
    found = exact_dedup.find_copies(docs).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    by_hash = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    for r in found:
        group = by_hash[r.text_sha256]
        keep = min((x for x in group if x[0] is not None), key=lambda x: (-len(x[1] or ""), x[0]))
        assert (r.keep_id, r.group_size) == (keep[0], len(group))
    assert exact_dedup.distinct_documents(docs).columns == docs.columns
    assert exact_dedup.distinct_documents(docs).count() == len(groups)


@pytest.mark.parametrize("capacity", [50, 4096, 30_000])
def test_buckets_split_only_when_overfull(spark, monkeypatch, capacity):
    monkeypatch.setattr(exact_dedup, "BUCKET_CAPACITY", capacity)
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    index = exact_dedup.build_index(many).select("key", "first_slot", "depth").collect()
    assert len(index) == 20_000
    bits = exact_dedup.full_depth(20_000)
    leading = lambda key, depth: (key % 2**64) >> (64 - depth)
    loads = Counter((depth, leading(r.key, depth)) for r in index for depth in range(bits + 1))
    for r in index:
        assert leading(r.key, r.depth) == r.first_slot >> (bits - r.depth)
        assert loads[r.depth, leading(r.key, r.depth)] <= capacity
        assert r.depth == 0 or loads[r.depth - 1, leading(r.key, r.depth - 1)] > capacity


def test_near_classes(docs):
    found = near_duplicates.near_classes(docs).collect()
    assert len(found) == len(documents())
    of = {r.doc_id: r.class_id for r in found if r.doc_id is not None}
    assert of[28] == of[20] == 20 and of[29] == of[21] == 21 and of[30] != of[22]
    assert of[25] == of[26] == 3 and of[31] == of[32] == of[33] and of[0] == 0
    assert sum(r.kept for r in found) == len(set(of.values()))


def test_near_classes_of_large_groups(spark):
    """Copies are each like their source but seldom like one another."""
    sources = [prose(1000 + k, 300) for k in range(2)]

    def copy(i: int) -> str:
        words, at = sources[i % 2].split(" "), random.Random(i).randrange(276)
        return " ".join(words[:at] + [f"own{i}x{k}" for k in range(24)] + words[at + 24 :])

    texts = [copy(i) for i in range(598)] + sources
    found = near_duplicates.near_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    sketches, windows = [[set(near_duplicates.sketch(w).tolist()) for w in map(near_duplicates.windows, texts)], [near_duplicates.windows(t) for t in texts]]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if root[a] != root[b] and sketches[a] & sketches[b] and near_duplicates.similarity(windows[a], windows[b]) >= near_duplicates.SIMILARITY:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(root)) and len(set(root)) < 5


def test_rows_without_or_with_repeated_ids_stay(spark):
    texts = [prose(2000 + i, 120) for i in range(6)]
    rows = [(None, t, f"s{i}") for i, t in enumerate(texts[:3])] + [(7, t, "r") for t in texts[3:]]
    junk = [(None, "##$$ " * 80, "junk"), (7, "too short", "junk")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for keep in (exact_dedup.distinct_documents, near_duplicates.distinct_documents):
        again = docs.union(docs.limit(2))
        assert sorted(r.text for r in keep(again).collect()) == sorted(texts)
    alike = docs.union(spark.createDataFrame([(None, edited(texts[0], 1, 1), "x")], docs.schema))
    assert near_duplicates.distinct_documents(alike).count() == len(texts)
    good = quality_rules.good_documents(docs.union(spark.createDataFrame(junk, docs.schema)))
    assert sorted(r.text for r in good.collect()) == sorted(texts)


def test_similarity_is_that_of_windows_in_order():
    text = prose(5, 300)
    for edits in (0, 1, 5, 30):
        other = edited(text, edits, edits)
        a, b = (set(zip(*(t.split()[k:] for k in range(5)))) for t in (text, other))
        exact = len(a & b) / len(a | b)
        assert near_duplicates.similarity(near_duplicates.windows(text), near_duplicates.windows(other), 0.3) == pytest.approx(exact if exact >= 0.3 else 0, abs=0.02)


def test_components(spark):
    chance = random.Random(4)
    links = [(chance.randrange(300), chance.randrange(300)) for _ in range(200)] + [(1000, 1000 + i) for i in range(1, 50)]
    root = {x: x for link in links for x in link}
    for _ in links:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: r for x, r in root.items() if x in found} and all(x in found for a, b in links for x in (a, b) if a != b)


def test_shards(docs):
    rows = sharding.assign_shards(docs, 4).collect()
    texts = {r[0]: r[1] or "" for r in documents()}
    assert len(rows) == len(documents())
    shard_of = defaultdict(set)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts.get(r.doc_id, texts[7]).encode()) + 1, zlib.crc32(texts.get(r.doc_id, texts[7]).encode()))
        shard_of[r.text_crc32].add(r.shard)
    assert all(len(s) == 1 for s in shard_of.values())
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert [s for _, s in sharding.schedule([("a", 9), ("b", 5), ("c", 4), ("d", 3)], 2)] == [0, 1, 1, 0]


def test_mix_reaches_targets(docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(documents())
    sizes = defaultdict(int)
    for r in documents():
        sizes[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    # Brute force: share what is left by weight until no source has more than three times its size.
    weights = dict(zip(("a", "b", None), (1, 2, 3)))
    target, left, open_ = dict.fromkeys(weights, 0.0), float(sum(sizes.values())), set(weights)
    while left > 1e-6 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += left * weights[s] / total
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in open_)
        for s in open_:
            target[s] = min(target[s], 3.0 * sizes[s])
        open_ = {s for s in open_ if target[s] < 3 * sizes[s]}
    source_of = {r[0]: r[3] for r in documents()}
    for source in weights:
        own = [r for r in rows if source_of[r.doc_id] == source]
        assert own[0].target == pytest.approx(target[source]) and sum(r.taken for r in own) == round(target[source])
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_packing_round_trip(docs, tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    pieces = packing.pack(docs, tokenizer).collect()
    texts = {r[0]: r[1] or "" for r in documents()} | {None: documents()[-1][1]}
    copies = Counter(r[0] for r in documents())
    ids = {k: np.array(whole.encode(t, add_special_tokens=False).ids + [0], "<u4") for k, t in texts.items()}
    covered, windows = Counter(), defaultdict(list)
    for p in pieces:
        assert p.doc_tokens == len(ids[p.doc_id]) and p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        covered.update((p.doc_id, i) for i in range(p.start, p.start + p.length))
        windows[p.sequence_id].append((p.offset, p.length))
    assert covered == Counter({(k, i): copies[k] for k in ids for i in range(len(ids[k]))})
    for parts in windows.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:k]) for k in range(len(parts))]
    assert sum(sum(n for _, n in parts) < 1024 for parts in windows.values()) <= 1


def test_neighbours_share_rare_terms():
    rests = [np.array(x, "<u2") for x in ([1, 2, 900, 901], [1, 2, 3], [1, 900, 901], [1, 3, 4])]
    shard = packing.Shard(rests)
    shard.used[0] = True  # the seed itself
    assert shard.neighbours(0)[0] == 2


def test_archives_round_trip(spark, scratch):
    html = ["<p>é</p>", "", None, "<p>é</p>", "a\r\n\r\nWARC/1.1\r\n\r\nb", "\n", "<p>é</p>"]
    urls = ["http://b.org/x", None, "http://a.org/?q=1", "http://a.org/\r\nX: 1", "http://[bad", "", "https://www.b.org/x"]
    pages = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string, same string")
    found = warc.archived(pages, f"{scratch}/archives").collect()
    first = {"": 1, html[0]: 0}
    assert len(found) == len(html)
    for r in found:
        body = html[r.page_id] or ""
        refers = first.get(body, r.page_id)
        assert r.payload_bytes == len(body.encode()) and r.payload_digest == base64.b32encode(hashlib.sha1(body.encode()).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if refers == r.page_id else ("revisit", refers))
    ordered = sorted(found, key=lambda r: (r.merge_range, r.merge_place))
    assert [(r.url_key, r.page_id) for r in ordered] == sorted((r.url_key, r.page_id) for r in found)


def test_loser_tree_merges():
    chance = random.Random(1)
    for k in (0, 1, 2, 5, 8):
        runs = [sorted((str(chance.randrange(50)), "t", i) for i in range(chance.randrange(1, 20))) for _ in range(k)]
        assert list(warc.loser_tree(runs)) == sorted((x for run in runs for x in run), key=warc.order)


def test_personal_data(docs):
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def right(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(x) <= 255 for x in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits))) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spark = docs.sparkSession
    more = ["a@b.com_x@y.org 1.2.3.4.5.6.7.8 007.1.1.1 0.0.0.256", "7" * 30_000, "+1" + " " * 2000 + "2 +1+1+123456789", "4111-1111-1111-1111 4111111111111112 a@b c@d.e-"]
    texts = {r[0]: r[1] or "" for r in documents() if r[0] is not None} | {1000 + i: t for i, t in enumerate(more)}
    rows = personal_data.listed(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    for r in rows:
        spans = [f"{k}:{m.start()}:{m.end()}" for k, p in kinds.items() for m in re.finditer(p, texts[r.doc_id]) if right(k, m[0])]
        assert r.spans == ",".join(spans) and r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()
        assert Counter(s.split(":")[0] for s in spans) == Counter({k: n for k in kinds if (n := r[f"n_{k}"])})


def test_looser_personal_data_among_decoys(spark):
    """Made-up addresses and numbers: strict ones to learn from, then disguised
    ones beside versions, dates and numbers with a wrong check digit."""
    def card(seed: int) -> str:
        start = [random.Random(seed).randrange(10) for _ in range(15)]
        odd = sum(sum(divmod(2 * d, 10)) for d in start[::2]) + sum(start[1::2])
        return "".join(map(str, [*start, -odd % 10]))

    rows = []
    for i in range(400):
        n = f"{random.Random(i).randrange(10**6, 10**7)}"
        rows.append(f"{prose(i, 5)} call +1 {200 + i} {n[:3]} {n[3:]} or mail {prose(i, 1).strip('.')}@host{i}.org, server 10.{i % 250}.7.{i % 9}, card {card(i)} now")
        rows.append(f"{prose(i, 5)} release {i % 9}.{i % 7}.{i % 5} of 2019-{100 + i}-{200 + i}, code {card(i)[:4]}.{card(i)[4:8]}.{card(i)[8:12]}.{(int(card(i)[12:]) + 1) % 10000:04}, 3 @ 4.50 each")
    kept = len(rows)
    hidden = ["jo.doe (at) example (dot) org", "555-010-9922", "amy[at]mail.net", "(415) 555-0134"]
    decoys = ["release 4.2.1", "2019-555-2020", "5 @ 3.20", "1234.5678.1234.5678"]
    rows += [f"{prose(7, 4)} {'call' if v[-1].isdigit() else 'mail'} {v} today" for v in hidden] + [f"{prose(9, 4)} {v} today" for v in decoys]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(4)
    added = {r.doc_id: [rows[r.doc_id][a.span.start : a.span.end] for a in r.added] for r in personal_data.personal_spans(docs).collect() if r.doc_id >= kept}
    assert [added[kept + i] for i in range(8)] == [[v] for v in hidden] + [[]] * 4
    clean = {r.doc_id: r.text for r in personal_data.redacted(docs).where(f"doc_id >= {kept}").collect()}
    for i, v in enumerate(hidden + decoys):
        assert (v in clean[kept + i]) == (v in decoys)


def test_personal_data_in_a_long_log(spark):
    """Time grows in step with the spans: 60,000 addresses in one text."""
    log = " ".join(f"10.0.{i % 250}.{i % 200} ok" for i in range(60_000))
    found = personal_data.listed(spark.createDataFrame([(1, log)], "doc_id long, text string")).first()
    places = [f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"[0-9.]+", log)]
    assert found.n_ip == 60_000 and found.spans == ",".join(places)


def test_toxicity_on_held_out_texts(spark):
    chance = random.Random(3)
    groups = ["women", "men", "muslim", "christian"]

    def text(i: int) -> str:
        # Abuse names one group more often, as a skewed sample of texts might.
        words = prose(i, 60).split()
        words.insert(5, "women" if i % 4 == 0 and chance.random() < 0.8 else chance.choice(groups))
        return " ".join(words + ["vilest", "scumbag"] * (i % 4 == 0))

    docs = spark.createDataFrame([(i, text(i)) for i in range(1200)] + [(5000, "the women met"), (5001, "the men met"), (5002, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.scored(docs, labels).collect()}
    assert min(scores[i] for i in range(800, 1200, 4)) >= 0.7
    assert max(scores[i] for i in range(800, 1200) if i % 4) < 0.7
    assert abs(scores[5000] - scores[5001]) < 0.05 and scores[5002] < 0.5


def test_perplexity_tells_prose_from_noise(spark):
    noise = lambda i: "".join(random.Random(i).choices("qwxyz#$%&0123456789", k=400))
    rows = [(i, prose(i, 80) if i % 5 else noise(i), "en") for i in range(300)] + [(900, None, None), (901, "", "xx"), (902, prose(902, 80), "xx")]
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(150)], "doc_id long, quality int")
    found = {r.doc_id: r for r in language_model.classified(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert all(found[i].kept == (i % 5 > 0) for i in range(150, 300))
    assert found[902].kept and not found[900].kept and found[900].perplexity is None


def test_probabilities_sum_to_one(spark):
    model = language_model.trained(spark.createDataFrame([(prose(i, 200),) for i in range(20)], "text string"))
    contexts = [int.from_bytes(c) for c in (b"\0\0\0", b"kal", b"zzz", b"a z")]
    asked = spark.createDataFrame([(c << 8 | last,) for c in contexts for last in range(256)], "gram long")
    sums = language_model.probabilities(asked, model).groupBy(F.shiftright("gram", 8)).agg(F.sum("p").alias("p")).collect()
    assert len(sums) == len(contexts) and all(r.p == pytest.approx(1) for r in sums)


def test_empty_tables(spark, tokenizer, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (
        quality_rules.judged(docs), exact_dedup.find_copies(docs), near_duplicates.near_classes(docs), sharding.assign_shards(docs), mixing.mix(docs),
        packing.pack(docs, tokenizer), personal_data.listed(docs), toxicity.scored(docs, labels), language_model.classified(docs, labels),
        warc.archived(pages, f"{scratch}/archives"), quality_rules.good_documents(docs), near_duplicates.distinct_documents(docs), mixing.mixed_documents(docs),
    ):
        assert result.count() == 0


def test_token_ids_of_endless_white_space(tokenizer):
    from tokenizers import Tokenizer

    encoder, library = TokenIds(tokenizer), Tokenizer.from_file(tokenizer)
    for text in (" " * 1_000_000, "a" + "\n" * 300_000 + "b  <|endoftext|>", "\x00\xad é 🙂", ""):
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_related_documents_share_windows(spark, tokenizer, monkeypatch):
    """Documents of a topic lie far apart in the table, and in many shards'
    worth of others."""
    monkeypatch.setattr(packing, "DOCUMENTS_PER_SHARD", 64)
    chance = random.Random(8)
    topics = [[prose(1000 + 40 * t + k, 1).strip(".") + chr(97 + t % 26) * 2 for k in range(30)] for t in range(20)]
    texts = [" ".join(chance.choices(topics[i % 20], k=40) + prose(i, 40).split()) for i in range(1200)]
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer).collect()
    windows = defaultdict(set)
    for p in pieces:
        windows[p.sequence_id].add(p.doc_id)
    shared = [Counter(d % 20 for d in w).most_common(1)[0][1] / len(w) for w in windows.values() if len(w) > 2]
    # By chance, the commonest topic of a window would have about a third.
    assert len(shared) > 50 and sum(shared) / len(shared) > 0.6
