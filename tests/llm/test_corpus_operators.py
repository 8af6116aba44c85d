"""Corpus operators against brute force, round trips and held-out accuracy, on
small rows built here: nulls, blanks, repeats, ties, long texts, further columns."""

from __future__ import annotations

import os
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from msglog.llm import chat, components, decontamination, html_text, languages, mixing, near_duplicates, packing, quality, queries, sharding, shingles, token_counts
from msglog.llm.tables import written

SCHEMA = "doc_id long, text string, lang string, source string, rank int"


def tokenizer(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    made: list[str | None] = [None, "", " \t\n", "one", "One", "a b c", "A  b\nc", "x " * 5000]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(20, 120))]
        made.append(" ".join(base))
        for edits in (0, 1, 1, 3, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            made.append(" ".join(copy))
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 7 else None, i) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(docs, texts, percent):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, percent).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_large_bucket_in_blocks(docs, monkeypatch):
    whole = near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    assert near_duplicates.near_duplicates(docs).orderBy("doc_id").collect() == whole


@pytest.fixture
def one_bucket(spark, monkeypatch):
    """Every text shares its first band with all others and no further one."""
    sketches = near_duplicates.sketches
    only = F.transform("bands", lambda x, i: F.when(i == 0, 0).otherwise(F.xxhash64("doc_id", i)))
    monkeypatch.setattr(near_duplicates, "sketches", lambda *args: sketches(*args).withColumn("bands", only))
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)


def test_split_buckets_lose_no_link(docs, request):
    whole = near_duplicates.near_duplicates(docs, 85).orderBy("doc_id").collect()
    request.getfixturevalue("one_bucket")
    assert near_duplicates.near_duplicates(docs, 85).orderBy("doc_id").collect() == whole


@pytest.mark.parametrize("percent", [80, 85])
def test_parts_still_large_after_the_split_lose_no_link(docs, request, monkeypatch, percent):
    whole = near_duplicates.near_duplicates(docs, percent).orderBy("doc_id").collect()
    request.getfixturevalue("one_bucket")
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    steps, left_over = [], near_duplicates.left_over

    def counted(large, *rest):
        steps.append(large.count())
        return left_over(large, *rest)

    monkeypatch.setattr(near_duplicates, "left_over", counted)
    assert near_duplicates.near_duplicates(docs, percent).orderBy("doc_id").collect() == whole
    assert len(steps) == 2 and steps[1] > 0


def test_split_buckets_leave_one_of_each(docs, request):
    whole = sorted(r.doc_id for r in near_duplicates.one_of_each(docs).collect())
    request.getfixturevalue("one_bucket")
    assert sorted(r.doc_id for r in near_duplicates.one_of_each(docs).collect()) == whole


def test_compared_rows_grow_with_the_group_not_its_square(spark, monkeypatch):
    # Made-up near copies of one text, each with some words of its own.
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    rows, link = [], near_duplicates.confirmed_links

    def counted(members, *rest):
        rows[-1] += members.count()
        return link(members, *rest)

    monkeypatch.setattr(near_duplicates, "confirmed_links", counted)
    for n in (100, 400):
        rows.append(0)
        texts = [" ".join(f"x{i}" if k == i % 200 else f"w{k}" for k in range(200)) for i in range(n)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {0}
    assert rows[1] < 6 * rows[0]


def test_texts_of_one_name_share_a_component(spark):
    texts = [" ".join(f"{c}{k}" for k in range(30)) for c in "abc"]
    rows = [(1, texts[0]), (2, texts[1]), (2, texts[0]), (3, texts[1]), (4, texts[2])]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(1, 1), (2, 1), (3, 1), (4, 4)}


def test_one_of_each_keeps_unnamed_rows_and_merges_repeats(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(2, text), (1, text + " end"), (1, text + " end"), (None, text), (3, None), (4, "")]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(kept.collect(), key=str) == sorted([rows[1], *rows[3:]], key=str)


def test_word_hashes_depend_on_the_word_alone(monkeypatch):
    names = ["a", "Bc", "bc", "d" * 90, "é", "e" * 17] * 40
    flat = np.frombuffer(" ".join(names).encode(), np.uint8)
    whole, _ = shingles.words(flat, np.array([0, len(flat)]))
    assert len(set(whole.tolist())) == 5 and (whole.reshape(-1, 6) == whole[:6]).all()
    for size in (1, 16, 100):
        monkeypatch.setattr(shingles, "HASHED_BYTES", size)
        monkeypatch.setattr(shingles, "_powers", shingles._Powers())
        assert (shingles.words(flat, np.array([0, len(flat)]))[0] == whole).all()


def test_hashing_words_takes_little_more_memory_than_their_text(monkeypatch):
    monkeypatch.setattr(shingles, "_powers", shingles._Powers())
    flat = np.frombuffer(b"seven words make up this short line " * 100_000, np.uint8)
    starts, ends, _ = shingles.spans(flat, np.array([0, len(flat)]))
    tracemalloc.start()
    try:
        shingles.span_hashes(flat, starts, ends)
        assert tracemalloc.get_traced_memory()[1] < 6 * len(flat)
    finally:
        tracemalloc.stop()


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 101), (102, 100)]
    random.Random(1).shuffle(links)
    found = dict(components.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}


def test_every_prefix_has_the_tokenizers_count():
    from tokenizers import Tokenizer

    data = tokenizer("byte_bpe_50k.json").decode()
    counter, library, rng = token_counts.PrefixCounter(data), Tokenizer.from_str(data), random.Random(2)
    parts = ["  ", "\n\n", " ", "'", "'re", "'s", "don", " of", "!!", "12", "é", "日本", "🙂", "<|endoftext|>", "<|end", "\t", "\xa0", "internationalization"]
    for _ in range(120):
        text = "".join(rng.choices(parts, k=rng.randint(0, 8)))
        assert counter.counts(text).tolist() == [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]


def test_token_budget_from_stored_counts(docs, texts):
    counts = token_counts.prefix_counts(docs, tokenizer("byte_bpe_50k.json").decode())
    rows = counts.select("doc_id", "prefix_tokens", token_counts.total_tokens("prefix_tokens").alias("n"), token_counts.fitting_chars("prefix_tokens", 10).alias("fits")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert len(r.prefix_tokens) == len(texts[r.doc_id] or "") + 1 and r.n == r.prefix_tokens[-1]
        assert r.fits == max(i for i, n in enumerate(r.prefix_tokens) if n <= 10)


def test_leaks_exact_and_edited(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = {i: [word() for _ in range(25)] for i in range(6)}
    filler = lambda n: [word() for _ in range(n)]
    edited = [word() if i % 6 == 5 else w for i, w in enumerate(items[1])]
    rows = [(1, filler(50) + items[0] + filler(9)), (2, filler(30) + edited + filler(30)), (3, filler(80)), (4, items[2][:6] + filler(40))]
    rows = [(i, " ".join(w)) for i, w in rows] + [(5, None), (6, ""), (7, " ".join(items[3]).upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(8, None), (9, "of it")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1), (7, 3)} and found[1, 0] == 1 > found[2, 1]
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_edited_leak_in_many_documents(spark):
    # Made-up words. The item also stands somewhere in full, where all its other seeds are rare.
    item = [f"w{i}" for i in range(40)]
    edited = [f"x{i}" if i % 5 == 4 else w for i, w in enumerate(item)]
    copies = [(i, " ".join([f"a{i}", *edited, f"b{i}"])) for i in range(30)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    for rows in (copies, [*copies, (30, " ".join(item))]):
        docs = spark.createDataFrame([*rows, (99, "w0 w1 w2 and nothing else")], "doc_id long, text string")
        assert {r.doc_id for r in decontamination.leaks(docs, benchmark).collect()} == {i for i, _ in rows}


def test_a_phrase_that_many_items_share_is_no_seed(spark, monkeypatch):
    items = [f"answer the question below now {' '.join(f'i{i}w{k}' for k in range(20))}" for i in range(2000)]
    seeds = decontamination.Seeds(list(range(2000)), items)
    phrase, bounds = decontamination.words(*next(decontamination.chunks(pa.array(["so answer the question below now"])))[1:])
    hits = lambda: len(seeds.hits(decontamination.runs(phrase, bounds, 3)[0])[0])
    assert hits() == 6000
    seeds.keep_rare({})
    assert hits() == 0 and len(seeds.seed) == 2000 * 20
    # Made-up documents: every run of item 0 is common in the corpus, and a copy of it is still found.
    common = [f"i0w{k} i0w{k + 1} i0w{k + 2} z{n}" for k in range(18) for n in range(20)]
    docs = spark.createDataFrame([(1, " ".join(common)), (2, items[0]), (3, "answer the question below now")], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items[:50])), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect() if r.doc_id > 1} == {(2, 0)}


def test_alignment_scores_equal_a_plain_table():
    rng = np.random.default_rng(7)
    items, passages = ([rng.integers(2, 7, rng.integers(1, 12)).astype(np.uint64) for _ in range(60)] for _ in range(2))
    for item, passage, score in zip(items, passages, decontamination.align(items, passages)):
        table = np.zeros((len(item) + 1, len(passage) + 1))
        for i, a in enumerate(item, 1):
            for j, b in enumerate(passage, 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (1 if a == b else -0.5), table[i - 1, j] - 0.5, table[i, j - 1] - 0.5)
        assert score == table.max()


def test_languages_on_held_out_texts(spark):
    rng = random.Random(5)
    sounds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["eau", "ou", "tion", "é"]}
    make = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(rng.randint(4, 80)))
    rows = [(i, make(lang), lang) for i, lang in enumerate(sorted(sounds) * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = languages.fit(table.where("doc_id % 4 <> 2"), per_language=100)
    odd = spark.createDataFrame([(-1, None, None), (-2, " 12 !", None), (-3, "", "aa")], table.schema)
    found = {r.doc_id: r for r in languages.identify(table.union(odd), network).collect()}
    held_out = [found[i].lang_pred == lang for i, _, lang in rows if i % 4 == 2]
    assert np.mean(held_out) > 0.95 and all(0 <= r.score <= 1 for r in found.values())
    assert {found[-i].lang_pred for i in (1, 2, 3)} == {"und"}
    assert languages.fit(table.limit(0)) is None and languages.identify(odd, None).count() == 3


def test_shards_are_exact_gapless_and_uniform(spark, docs, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 10)
    rows = sharding.shuffle_into_shards(docs.withColumn("shard", F.lit(99)), 7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[k]) for k in range(7)]
    assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sharding.shuffle_into_shards(docs.limit(0), 4).count() == 0


def test_copies_of_a_row_are_scattered(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 50)
    rows = [(i, f"text {i}") for i in range(100)] * 4 + [(None, "often")] * 400
    dealt = sharding.shuffle_into_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    shards = defaultdict(list)
    for r in dealt:
        shards[r.doc_id].append(r.shard)
    assert len(dealt) == 800 and min(shards[None].count(k) for k in range(4)) > 60
    assert sum(len(set(x)) == 1 for x in shards.values()) < 15


def test_hypergeometric_of_large_populations(monkeypatch):
    monkeypatch.setattr(sharding, "NUMPY_LIMIT", 2)
    rng = np.random.default_rng(1)
    drawn = [sharding.hypergeometric(rng, 50, 70, 30) for _ in range(3000)]
    assert abs(np.mean(drawn) - 12.5) < 0.2 and abs(np.var(drawn) - 12.5 * 70 / 120 * 90 / 119) < 0.6


def test_shortage_goes_to_siblings_first():
    supply = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "z"): 1000.0}
    assert mixing.leaf_budgets(supply, {}, 100) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert mixing.leaf_budgets(supply, {("a",): 3}, 400) == {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 290}


def test_mixture_fills_each_leaf_up_to_its_next_document(docs):
    out = mixing.mix(docs, [F.col("source")], {("s0",): 2, ("s2",): 0}, epochs=3)
    rows = out.withColumn("n", mixing.count_words("text")).collect()
    total = docs.agg(F.sum(mixing.count_words("text"))).first()[0]
    by = defaultdict(int)
    for r in rows:
        by[r.source] += r.n
    assert by["s2"] == 0 and total - 3 * 5000 <= sum(by.values()) <= total
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows) and max(r.epoch for r in rows) <= 2


def test_languages_without_a_share_do_not_displace_the_others(spark):
    langs = ["en", "de", "fr", "es", "pl", "it", None]
    rows = [(i, "ten words " * 5, langs[i % 7], f"src{i % 2}") for i in range(1400)]
    mixed = queries.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    others = sum(r.lang not in langs[:4] for r in mixed)
    assert 0.03 < others / len(mixed) < 0.06 and 1380 <= len(mixed) <= 1400


def test_packing_loses_no_token(docs, texts):
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    encoding, parts = packing.encoding(ranks), defaultdict(dict)
    for r in packing.pack(docs, ranks, size=256).collect():
        assert len(r.input_ids) == len(r.position_ids) == 256 and r.cu_seqlens[-1] == r.n_tokens
        for doc, at, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            parts[doc][at] = r.input_ids[a:b]
            assert r.position_ids[a:b] == list(range(b - a))
    assert {d: encoding.decode(sum((p[k] for k in sorted(p)), [])[:-1]) for d, p in parts.items()} == {i: t or "" for i, t in enumerate(texts)}


def test_very_long_white_space_packs_and_decodes(spark):
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    encoding, texts = packing.encoding(ranks), {1: " " * 2_000_000, 2: "a" + "\n" * 120_001 + "b", 3: None}
    ids = {i: packing.token_ids(encoding, t) for i, t in texts.items()}
    assert {i: encoding.decode(x) for i, x in ids.items()} == {i: t or "" for i, t in texts.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.n for r in docs.select("doc_id", packing.count_tokens(ranks)("text").alias("n")).collect()} == {i: len(x) for i, x in ids.items()}
    assert packing.pack(docs, ranks).agg(F.sum("n_tokens")).first()[0] == sum(map(len, ids.values())) + 3


def test_binary_matrices_equal_the_packed_rows(spark, docs):
    packs = written(packing.pack(docs, tokenizer("byte_bpe_50k.tiktoken"), size=128), "packs")
    rows, seen = {r.pack_id: r for r in packs.collect()}, 0
    for block in written(packing.matrices(packs), "matrices").collect():
        ids, places = (np.frombuffer(x, "<i4").reshape(-1, 128) for x in (block.input_ids, block.position_ids))
        bounds = np.split(np.frombuffer(block.cu_seqlens, "<i4"), np.cumsum(np.frombuffer(block.segments, "<i4"))[:-1])
        for k, pack in enumerate(block.pack_ids):
            row = rows[pack]
            assert ids[k].tolist() == row.input_ids and places[k].tolist() == row.position_ids and bounds[k].tolist() == row.cu_seqlens
        seen += len(block.pack_ids)
    assert seen == len(rows)


def test_token_budgets_hold_for_texts_without_spaces(spark):
    # Made-up texts; the further columns have names that the operator might use itself.
    japanese = "日本語の文章です。"
    rows = [(i, japanese * 6 if i % 2 else "some english words " * 9, "ja" if i % 2 else "en", i, i, i) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, rest int, whole int, leaf int")
    count = packing.count_tokens(tokenizer("byte_bpe_50k.tiktoken"))
    mixed = mixing.mix(docs, [F.col("lang")], {("ja",): 0.3, ("en",): 0.7}, tokens=count("text"))
    assert mixed.columns == [*docs.columns, "epoch"]
    held = dict(mixed.groupBy("lang").agg(F.sum(count("text"))).collect())
    assert abs(held["ja"] / sum(held.values()) - 0.3) < 0.01 and mixed.where("rest <> whole or whole <> leaf").isEmpty()


def test_best_fit_takes_the_tightest_room():
    rng = random.Random(6)
    for _ in range(30):
        lengths, size = [rng.randint(1, 20) for _ in range(40)], 20
        room: list[int] = []
        for n in sorted(lengths, reverse=True):
            fits = [r for r in room if r >= n]
            room.remove(min(fits)) if fits else None
            room.append((min(fits) if fits else size) - n)
        assert sorted(size - sum(lengths[i] for i in row) for row in packing.best_fit(lengths, size)) == sorted(room)


def test_repeated_windows_and_host_verdicts(spark, docs, texts):
    def repeated(text):
        words, seen, hit = (text or "").split(), defaultdict(list), set()
        for i in range(len(words) - 7):
            seen[tuple(words[i : i + 8])].append(i)
        for at in seen.values():
            if len(at) > 1:
                hit.update(k for i in at for k in range(i, i + 8))
        return len(hit)

    found = {r.doc_id: r for r in quality.assess(docs).collect()}
    assert {i: r.n_repeat_words for i, r in found.items()} == {i: repeated(t) for i, t in enumerate(texts)}
    hosts = [("bad", True)] * 40 + [("small", True)] + [(f"h{i}", k == 0) for i in range(20) for k in range(40)]
    rates = {r.host: r.rate for r in quality.host_rates(spark.createDataFrame(hosts, "source string, base_failed boolean")).collect()}
    assert rates["bad"] > quality.MAX_HOST_RATE > rates["small"] > rates["h1"]
    assert quality.keep_good(docs).columns == docs.columns


def test_chat_log_folds_and_reads_back(spark):
    # Made-up events; some texts imitate the template's control strings.
    events = [
        (1, 1, 0, "message", "user", "\\### Assistant: </turn> ok"), (1, 2, 1, "delta", "assistant", "Hel"), (1, 2, 2, "delta", None, "lo"),
        (1, 2, 3, "regenerate", None, "x"), (1, 2, 4, "delta", None, "Good "), (1, 2, 5, "delta", None, "day\\"), (1, 1, 6, "edit", None, "\\e</turn>\n: "),
        (2, 1, None, "message", None, None),
    ]
    messages = chat.final_messages(spark.createDataFrame(events, "conv_id long, message long, seq long, kind string, role string, text string"))
    read = {r[0]: (r[1], r[2]) for r in chat.render(messages).select("conv_id", chat.parse(F.col("formatted")), chat.trained_text(F.col("segments"))).collect()}
    assert read == {1: ([("user", "\\e</turn>\n: "), ("assistant", "Good day\\")], "Good day\\"), 2: ([("", "")], "")}


def test_pages_without_templates(spark):
    # Made-up pages of one host: a box that all share has no telling name.
    page = "<body><header>Site</header><div><b>Our</b> offers</div><div class='x'>Text {0} &lt;b&gt; <i>bo</i>ld<p>more {0}<p>{0}</div><div id=comments>no</div><a b='>'>"
    rows = [(i, "http://A.org/x", page.format(i)) for i in range(8)] + [(9, None, None), (10, "http://a.org", "<article><h1>T</h1><p>Our  offers<script>x</script></article> rest")]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Text {i} <b> bold\nmore {i}\n{i}" for i in range(8)} | {9: "", 10: "T\nOur offers"}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<nav class='main-menu'>Menu</nav><div id='main-header'>Top</div><div>Story</div>", "Top\nStory"),
        ("<nav class='main'>Menu</nav><div>Story</div>", "Story"),
        ("<div class='main-menu'>Menu</div><div class='wide main-content'>Story</div><div>Rest</div>", "Story"),
        ("<div>Rest</div><div role=main class='no-sidebar'>Story</div>", "Story"),
        ("<a id='main-content'></a><div>Story</div>", "Story"),
        ("<div>The story itself</div><section class=comments><article class=comment>Yes</article></section>", "The story itself"),
    ],
)
def test_only_whole_names_mark_the_main_text(page, text):
    assert html_text.Page(f"<body>{page}</body>").text(set()) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<body class='has-sidebar'><article>Story</article>", "Story"),
        ("<body class='has-sidebar'><div>Story</div><div class=sidebar>Side</div>", "Story"),
        ("<div class='page with-sidebar'><article>Story</article><div class=sidebar>Side</div></div>", "Story"),
        ("<form><nav>Menu</nav><main><div class='with-banner'><article>Story</article></div></main></form>", "Story"),
        ("<form><nav>Menu</nav><div>A longer story</div><div class=ad>Buy</div></form>", "A longer story"),
        ("<main><form>Story</form></main>", "Story"),
        ("<article><div class='widget'>A longer story</div><div class=ad>Buy</div></article>", "A longer story"),
        ("<article>Story<div class=comments>A very long comment</div></article>", "Story"),
        ("<div class=widget><article>Story 1</article></div><div class=widget><article>Story 2</article></div>", "Story 1\nStory 2"),
        ("<article>A longer story</article><aside class=related><article>Next</article></aside>", "A longer story"),
    ],
)
def test_wrappers_named_like_noise_keep_the_main_text(page, text):
    assert html_text.Page(page).text(set()) == text


def test_recurring_boxes_in_main_go_and_shared_passages_in_articles_stay(spark):
    # Made-up pages.
    page = "<main><div class=x>Office closed</div><article><p>Story {0}</p><p>Shared words</p></article><p>Buy now</p></main>"
    rows = [(i, "http://a.org", page.format(i)) for i in range(12)]
    found = {r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {f"Story {i}\nShared words" for i in range(12)}


def test_a_template_does_not_depend_on_the_size_of_its_host(spark):
    # Made-up pages: a notice on 20 of 300 pages, a quotation on 3.
    page = lambda i: f"<div>Story {i}</div>" + "<div>Office closed</div>" * (i < 20) + "<p>To be or not to be</p>" * (i % 100 == 50)
    rows = [(i, "http://a.org", page(i)) for i in range(300)] * 2
    found = html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == sorted((i, f"Story {i}" + "\nTo be or not to be" * (i % 100 == 50)) for i, _, _ in rows)
