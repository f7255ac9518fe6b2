"""Document operators against plain Python versions, on small odd tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterline.llm import decontaminate, host_rules, language_crf, line_dedup, mixing, repeats, sharding, shingle_join

from .rows import SCHEMA, documents, edited, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return docs.collect()


@pytest.fixture
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def counted(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_measures(docs, rows, none):
    want = Counter()
    for r in rows:
        text = r.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want[(r.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
              len(lines) - len(set(lines)), len(repeated))] += 1
    assert counted(host_rules.judge(docs), "doc_id", *host_rules.MEASURES) == want
    assert host_rules.judge(none).count() == 0


def test_bad_host_takes_its_documents_along(spark):
    good, bad = prose(3, 60), "too short"
    rows = [(i, good, None, "good", 0, None, None, 0, 0) for i in range(40)]
    rows += [(100 + i, bad if i else good, None, "bad", 0, None, None, 0, 0) for i in range(200)]
    rows += [(900, bad, None, "tiny", 0, None, None, 0, 0), (901, good, None, None, 0, None, None, 0, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = host_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(40), 901]
    rates = {r.host: r.host_rate for r in host_rules.judge(docs).collect()}
    assert rates["good"] < 0.1 < rates["tiny"] < 1 and rates["bad"] > 0.9


def test_one_bad_host_among_ordinary_ones(spark):
    """With the default limits: a host whose failures stand out goes, hosts like the others stay."""
    good, bad = prose(3, 60), "too short"
    rows = [(1000 * h + i, bad if i % 100 < (60 if h == 7 else 8 + h % 5) else good, None, f"h{h}", 0, None, None, 0, 0) for h in range(12) for i in range(100)]
    got = host_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.host for r in got if not r.kept and not r.base_failed} == {"h7"}
    assert all(r.kept != r.base_failed for r in got if r.host != "h7") and not any(r.kept for r in got if r.host == "h7")


def test_near_duplicates(docs, rows, none):
    def shingles(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(r.text) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    smallest = defaultdict(lambda: None)
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            smallest[group[i]] = min(r.doc_id, smallest[group[i]] or r.doc_id)
    want = Counter((r.doc_id, len(sets[i]), smallest[group[i]]) for i, r in enumerate(rows))
    assert counted(shingle_join.near_duplicates(docs), "doc_id", "n_shingles", "component_id") == want

    kept = shingle_join.one_per_group(docs)
    assert kept.columns == docs.columns
    worded = {group[i] for i, s in enumerate(sets) if s}
    assert kept.count() == len(worded) + sum(not s for s in sets)
    assert shingle_join.near_duplicates(none).count() == shingle_join.one_per_group(none).count() == 0


def test_links_at_the_threshold(spark):
    """Sets that differ in as many elements as links allow, or in one more, at many sizes."""
    rows, want = [], 0
    for n in (5, 9, 18, 40, 90, 200, 700):
        text = prose(n, n + 4)
        for spare in (0, 1):
            extra = " ".join(f"w{k}" for k in range(n // 4 + spare))
            i = len(rows)
            rows += [(i, text.replace(" ", f" {n}{spare}"), None, None, 0, None, None, 0, 0)]
            rows += [(i + 1, f"{rows[-1][1]} {extra}", None, None, 0, None, None, 0, 0)]
            want += 100 * n >= 80 * (n + n // 4 + spare)
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert found.where("doc_id != component_id").count() == want


def test_long_texts_from_one_template(spark, monkeypatch):
    """Long texts that share half of their words are told apart before any text is read,
    and the few links among them are found, also across blocks."""
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 5)
    compared, verify = [], shingle_join._verify
    monkeypatch.setattr(shingle_join, "_verify", lambda pairs, texts: compared.append(pairs.count()) or verify(pairs, texts))
    template = prose(1, 1500)
    texts = [f"{template} {prose(100 + i, 1500)}" for i in range(30)]
    texts += [edited(t, [1600 + 60 * k for k in range(20)]) for t in texts[:10]]
    rows = spark.createDataFrame([(i, t, None, None, 0, None, None, 0, 0) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(rows).collect()}
    assert found == {i: i % 30 for i in range(40)}
    assert sum(compared) <= 20


@pytest.mark.parametrize("bucket_texts", [repeats.BUCKET_TEXTS, 2])
def test_repeated_passages(docs, rows, none, monkeypatch, bucket_texts):
    monkeypatch.setattr(repeats, "BUCKET_TEXTS", bucket_texts)
    first = {}
    lowest = repeats.NO_DOCUMENT
    for r in rows:
        data = (r.text or "").encode()
        for p in range(len(data) - 99):
            place = (lowest if r.doc_id is None else r.doc_id, p)
            key = data[p : p + 100]
            first[key] = min(first.get(key, place), place)
    want = Counter()
    for r in rows:
        data = (r.text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if first[data[p : p + 100]] < (lowest if r.doc_id is None else r.doc_id, p):
                gone[p : p + 100] = True
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        want[(r.doc_id, kept, len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()))] += 1
    got = Counter((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeats.remove_repeats(docs).collect())
    assert got == want
    assert repeats.remove_repeats(none).count() == 0


def test_passage_in_very_many_documents(spark, monkeypatch):
    """The edges of a passage that all documents share don't meet in one index."""
    monkeypatch.setattr(repeats, "BUCKET_TEXTS", 10)
    texts, crowded = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)
    index = repeats._repeated_strings

    def watched(table, *more):
        n = sum(len(p) // 32 for p in table["places"].to_pylist())
        texts.add(n)
        crowded.add(int(n > 100))
        return index(table, *more)

    monkeypatch.setattr(repeats, "_repeated_strings", watched)
    passage = prose(1, 60)
    rows = [(i, f"{prose(10 + i, 30)} {passage} {prose(1000 + i, 30)}", None, None, 0, None, None, 0, 0) for i in range(300)]
    got = {r.doc_id: r.n_removed for r in repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[0] == 0 and all(len(passage) + 2 <= got[i] <= len(passage) + 12 for i in range(1, 300))
    assert texts.value >= 600 and crowded.value == 0


@pytest.mark.parametrize("volume_bytes", [line_dedup.VOLUME_BYTES, 1])
def test_shared_lines(spark, monkeypatch, volume_bytes):
    monkeypatch.setattr(line_dedup, "VOLUME_BYTES", volume_bytes)
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 2)
    shared = [prose(i, 12) for i in range(6)]
    texts = {i: "\n".join([shared[i % 6], f"own {i}", f"\t{shared[(i + 1) % 6].upper()} ", "short"]) for i in range(18)}
    texts |= {50: None, 51: "", 52: shared[0], 53: f"{shared[1]}\n{shared[1]}\n", 54: "\n\n"}
    rows = [(i, t, None, None, 0, None, None, 0, 0) for i, t in texts.items()]
    rows += [(3, texts[3], None, None, 0, None, None, 0, 0), (None, shared[2], None, None, 0, None, None, 0, 0)]

    def key(line):
        return line.strip(" \t\n\v\f\r").lower()

    holders = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(-1 if r[0] is None else r[0])
    want = Counter()
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == r[0]]
        want[(r[0], "\n".join(kept), len(lines), len(lines) - len(kept))] += 1
    got = line_dedup.drop_shared_lines(spark.createDataFrame(rows, SCHEMA))
    assert counted(got, "doc_id", "text", "n_lines", "n_dropped") == want
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("volume_bytes", [decontaminate.VOLUME_BYTES, 1])
def test_benchmark_items(spark, docs, none, monkeypatch, volume_bytes):
    monkeypatch.setattr(decontaminate, "VOLUME_BYTES", volume_bytes)
    item = "The quick brown fox jumps over the lazy dog while the old cat sleeps in warm sunshine all day long"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "short"), (5, item), (None, item)], "item_id long, text string")
    texts = {
        1: f"{prose(1, 40)} {item} {prose(2, 40)}", 2: item.upper().replace(" ", " \n "), 3: item.replace("fox", "ox").replace("cat", "rat"),
        4: item[:50], 5: prose(3, 200), 6: f"{item}\n{item}", 7: None, 8: "",
    }
    rows = spark.createDataFrame([(i, t, None, None, 0, None, None, 0, 0) for i, t in texts.items()], SCHEMA)
    found = {(r.doc_id, r.item_id): r.distance for r in decontaminate.contaminated(rows, benchmark).collect()}
    assert found == {(d, i): 2 if d == 3 else 0 for d in (1, 2, 3, 6) for i in (1, 5)}
    clean = decontaminate.without_benchmark(rows, benchmark)
    assert clean.columns == rows.columns and sorted(r.doc_id for r in clean.collect()) == [4, 5, 7, 8]
    assert decontaminate.without_benchmark(docs, benchmark.limit(0)).count() == docs.count()
    assert decontaminate.contaminated(none, benchmark).count() == 0


def test_large_benchmark_is_searched_a_volume_at_a_time(spark, monkeypatch):
    def searches(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("(text#")

    items = [prose(50 + i, 20) for i in range(4)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = spark.createDataFrame([(i, f"{prose(i, 9)} {t}", None, None, 0, None, None, 0, 0) for i, t in enumerate(items)], SCHEMA)
    whole = decontaminate.contaminated(rows, benchmark)
    monkeypatch.setattr(decontaminate, "VOLUME_BYTES", 1)
    found = decontaminate.contaminated(rows, benchmark)
    assert searches(found) == searches(whole) > 0
    assert counted(found, "doc_id", "item_id") == Counter((i, i) for i in range(4))


def test_short_benchmark_items_match_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Who  wrote Emma?"), (2, "two plus two"), (3, " ")], "item_id long, text string")
    texts = ["Q: who wrote emma? A", "who wrote emmas?", "two plus twofold, two plus two.", "two plus twos", "two plus two", "xtwo plus two", ""]
    rows = spark.createDataFrame([(i, t, None, None, 0, None, None, 0, 0) for i, t in enumerate(texts)], SCHEMA)
    assert counted(decontaminate.contaminated(rows, benchmark), "doc_id", "item_id", "distance") == Counter([(0, 1, 0), (2, 2, 0), (4, 2, 0)])


def test_leaks_by_brute_force(spark):
    """Every item against every text, by an edit distance computed cell by cell."""
    rng = np.random.default_rng(11)

    def least(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            new = [row[0] + 1]
            for j, y in enumerate(b):
                new.append(min(new[-1] + 1, row[j + 1] + 1, row[j] + (x != y)))
            row = new
        return min(row)

    items = {i: prose(700 + i, 3 + i % 9) for i in range(40)}
    texts = {}
    for d in range(60):
        item = list(items[d % 40])
        for _ in range(d % 7):
            at = int(rng.integers(len(item)))
            item[at : at + int(rng.integers(0, 2))] = [str(rng.choice(list("xyz ")))] * int(rng.integers(0, 2))
        texts[d] = f"{prose(900 + d, 6)} {''.join(item)} {prose(800 + d, 6)}"
    want = set()
    for d, text in texts.items():
        for i, item in items.items():
            errors, n = len(item) // decontaminate.BYTES_PER_ERROR, least(item, " ".join(text.split()))
            if n <= errors and (errors or f" {item} " in f" {text} "):
                want.add((d, i, n))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    rows = spark.createDataFrame([(d, t, *[None] * 7) for d, t in texts.items()], SCHEMA)
    got = {tuple(r) for r in decontaminate.contaminated(rows, benchmark).select("doc_id", "item_id", "distance").collect()}
    assert got == want and len({n for _, _, n in got}) > 2


def test_edit_distance():
    def plain(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            new = [row[0] + 1]
            for j, y in enumerate(b):
                new.append(min(new[-1] + 1, row[j + 1] + 1, row[j] + (x != y)))
            row = new
        return min(row)

    rng = np.random.default_rng(1)
    for _ in range(300):
        a, b = (bytes(rng.integers(97, 100, n).astype(np.uint8)) for n in rng.integers(1, 12, 2))
        assert decontaminate.distance(a, b) == plain(a, b)


def test_mix(spark, docs, none, monkeypatch):
    sizes = [100, 50, 10, 500, 0]
    goal = mixing.targets(sizes)
    assert sum(goal) == pytest.approx(660) and all(g <= 3 * s for g, s in zip(goal, sizes))
    assert goal == pytest.approx([262.5, 105, 30, 262.5, 0])

    monkeypatch.setattr(mixing, "BUCKET_ROWS", 20)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    rows = [(i, prose(i, 5 + i % 40), None, f"s{i % 4}" if i % 7 else None, 0, None, None, 0, 0) for i in range(1200)]
    mix = mixing.mix(spark.createDataFrame(rows, SCHEMA), carry=False)
    got = mix.collect()
    assert len(got) == 1200 and sum(r.size for r in got) == sum(len(r[1].split()) for r in rows)
    by = defaultdict(lambda: [0, 0])
    for r in got:
        share = r.target / r.source_size
        assert int(share) <= r.copies <= int(share) + 1
        by[r.source_size][0] += r.size * r.copies
        by[r.source_size][1] = r.target
    assert all(abs(taken - target) <= 60 for taken, target in by.values())
    again = mixing.mix(spark.createDataFrame(rows, SCHEMA).repartition(7), carry=False)
    assert counted(again, "doc_id", "copies") == Counter((r.doc_id, r.copies) for r in got)
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(none).count() == 0


def test_short_documents_make_up_for_a_long_one():
    size = np.sort(np.concatenate(([9000], np.random.default_rng(1).integers(20, 400, 90))))[::-1]
    copies = np.zeros(len(size))
    for seed in range(3000):
        taken, held, part = mixing._round_bucket(size, 0.4, [seed])
        assert held >= 0 or part == 0
        taken[held] += round(part) if held >= 0 else 0
        assert abs((taken * size).sum() - 0.4 * size.sum()) <= 40
        copies += taken
    assert abs(copies[0] / 3000 - 0.4) < 0.04 and abs(copies.mean() / 3000 - 0.4) < 0.02


def test_shards(docs, rows, none, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 5_000)
    got = sharding.write_shards(docs, 4).select("row.doc_id", F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")), "shard", "slot").collect()
    assert Counter(r[:2] for r in got) == Counter((r.doc_id, zlib.crc32((r.text or "").encode())) for r in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.write_shards(none, 4).count() == 0
    distinct = docs.dropDuplicates()
    places = [counted(sharding.write_shards(distinct.repartition(n), 4).select("row.*", "shard", F.col("slot").alias("at")), *distinct.columns, "shard", "at") for n in (2, 9)]
    assert places[0] == places[1]


def _phrases(language: str, seed: int, words: int) -> str:
    """Invented words with the endings of two invented languages."""
    rng = np.random.default_rng([seed, language == "xa"])
    ends = ["ung", "keit", "ich"] if language == "xa" else ["ment", "eau", "oir"]
    return " ".join("".join(rng.choice(list("bdgklmnprst"), 3)) + str(rng.choice(ends)) for _ in range(words))


def test_language_of_unseen_and_mixed_texts(spark, none):
    rows = [(i, _phrases(lang, i, 40), lang, None, 0, None, None, 0, 0) for i in range(150) for lang in ("xa", "xb")]
    model = language_crf.learn(spark.createDataFrame(rows, SCHEMA), language_crf.Training(sequences=800))
    texts = {i: _phrases("xa" if i % 2 else "xb", 1000 + i, 30) for i in range(100)}
    texts |= {200: None, 201: "", 202: "12 + 34 — …", 203: f"{_phrases('xa', 5000, 20)} {_phrases('xb', 5000, 10)}"}
    sent = spark.sparkContext.broadcast(model)
    df = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    got = {r[0]: r[1] for r in df.select("doc_id", language_crf.detect_language(F.col("text"), sent)).collect()}
    assert np.mean([got[i].lang == ("xa" if i % 2 else "xb") for i in range(100)]) >= 0.98
    assert all(got[i].lang == "und" and got[i].score == 0 for i in (200, 201, 202))
    assert got[203].lang == "xa" and got[203].switches == 1
    p, _ = model.word_probabilities(pa.array([texts[203]]))
    assert ((p.argmax(axis=1) == 0) == (np.arange(30) < 20)).mean() >= 0.9
    nothing = spark.sparkContext.broadcast(language_crf.learn(none))
    assert df.select(language_crf.detect_language(F.col("text"), nothing).alias("x")).where("x.lang != 'und'").count() == 0


def test_training_sees_whole_texts(spark):
    """A language told only by the end of long texts is learned."""
    rows = [(i, "12 " * 2000 + _phrases(lang, i, 400), lang, None, 0, None, None, 0, 0) for i in range(60) for lang in ("xa", "xb")]
    model = spark.sparkContext.broadcast(language_crf.learn(spark.createDataFrame(rows, SCHEMA), language_crf.Training(sequences=800)))
    unseen = spark.createDataFrame([(lang, _phrases(lang, 5000 + i, 30)) for i in range(40) for lang in ("xa", "xb")], "lang string, text string")
    got = unseen.select("lang", language_crf.detect_language(F.col("text"), model)["lang"].alias("found")).collect()
    assert np.mean([r.lang == r.found for r in got]) > 0.95


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(3)
    scores, transitions = rng.normal(size=(4, 2)), rng.normal(size=(2, 2))
    want = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        w = np.exp(sum(scores[t, y] for t, y in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:])))
        for t, y in enumerate(path):
            want[t, y] += w
    got = language_crf.forward_backward(np.concatenate([scores, scores[:1]]), np.array([0, 4, 4, 5]), transitions)[2]
    assert np.allclose(got[:4], want / want.sum(axis=1, keepdims=True))


def test_edited_copy_keeps_its_length():
    assert len(edited(prose(1, 9), [2]).split(" ")) == 9
