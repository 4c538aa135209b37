"""Near duplicates, benchmark overlap, quality and quotations against brute-force versions."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from creditlens.llm import contamination, quality, quotations, simhash

WORDS = "alpha Beta gamma delta eps x1 é".split()


def _slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs_within_the_distance(spark):
    rng = random.Random(5)
    base = [[rng.choice(WORDS) + str(rng.randrange(99)) for _ in range(400)] for _ in range(6)]
    texts = [None, "", " \t", "one", "one two", "ONE two", "one"]
    for words in base:
        for _ in range(15):
            copy = list(words)
            copy[rng.randrange(400)] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, fingerprint int")
    prints = [_slow_fingerprint(x) for x in texts]
    group = list(range(len(texts)))
    for _ in texts:  # spread the smallest id over links until nothing can change
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    got = {x.doc_id: (x.fingerprint % 2**64, x.component_id) for x in simhash.near_duplicates(docs).collect()}
    assert got == {i: x for i, x in enumerate(zip(prints, group))}
    assert sorted(x.doc_id for x in simhash.without_near_duplicates(docs).collect()) == sorted(set(group))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "e f g h"), (None, "e f g h"), (0, "i j k l"), (2, "i j k l"), (2, "m n o p")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=lambda x: x[1]) == [(1, "a b c d"), (None, "e f g h"), (0, "i j k l"), (2, "m n o p")]


def _slow_overlap(text, items, window):
    def split(x):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))

    words, hit, names = split(text), set(), set()
    for name, item in items:
        parts = split(item)
        size = min(window, len(parts))
        for i in range(len(parts) - size + 1) if size else ():
            for k in range(len(words) - size + 1):
                if words[k : k + size] == parts[i : i + size]:
                    hit.update(range(k, k + size))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("block", [60, 1 << 20])
def test_overlap_equals_comparing_every_window(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
    rng = random.Random(7)
    texts = [" ".join(rng.choice(WORDS) for _ in range(n)) for n in (0, 1, 4, 30, 30, 900)] + [None, "--", "Beta-gamma\x80"]
    items = [(i, " ".join(rng.choice(WORDS) for _ in range(n))) for i, n in enumerate((0, 1, 4, 5, 9))]
    items += [(9, texts[3][:90]), (2, "zz"), (10, None), (9, texts[5][100:300])]
    docs = spark.createDataFrame([(i, x, "kept") for i, x in enumerate(texts)], "doc_id long, text string, item_id string")
    found = contamination.find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string"), window=6)
    got = {x[0]: x[1:] for x in found.select("doc_id", "overlap.n_words", contamination.hit_words(), "overlap.items").collect()}
    assert got == {i: _slow_overlap(x, items, 6) for i, x in enumerate(texts)}


def test_quality_separates_held_out_documents(spark):
    rng = random.Random(3)  # made-up texts: good prose, shouting, and prose with an insult
    def text(grade):
        words = [rng.choice("the river runs slowly past old stone houses near a quiet harbour".split()) for _ in range(40)]
        return " ".join(words if grade == 2 else words[:20] + ["nitwit"] + words[20:] if grade == 1 else [x.upper() + "!!" for x in words])

    rows = [(i, text(i % 3), i % 3) for i in range(600)]
    docs = spark.createDataFrame([x[:2] for x in rows] + [(None, None), (999, None)], "doc_id long, text string")
    ratings = spark.createDataFrame([(x[0], x[2]) for x in rows if x[0] < 400] + [(None, 1), (5000, None)], "doc_id long, grade int")
    rated = docs.select("doc_id", quality.rate(quality.train(docs, ratings)).alias("rated"))
    found = {x.doc_id: x for x in rated.select("doc_id", "rated.*", quality.accepted().alias("kept")).collect()}
    assert all(found[i].kept == (grade == 2) and abs(found[i].expected_grade - grade) < 0.5 for i, _, grade in rows if i >= 400)
    assert len(found) == 602
    with pytest.raises(ValueError):
        quality.train(docs, ratings.where("grade = 1"))


def test_replies_follow_what_they_quote(spark):
    messages = [  # made-up mail
        (1, "a", "Hello there\nfriend"), (2, "b", "> hello  there\n> friend\n\nHi!"), (3, "a", "> Hi!\n>> Hello there\n>> friend\nHow are you?"),
        (4, "c", "Hello there\nfriend"), (5, "d", "> Hello there\n> friend\nyes?"), (6, "e", None), (7, None, "> unknown\nwhat"),
        (8, "g", "> How are you?\n> > Hi!\nFine"), (None, "h", "lost"),
    ]
    threads = quotations.link_quotations(spark.createDataFrame(messages, "message_id long, role string, text string"))
    got = sorted((x.conversation_id, x.position, x.message_id, x.reply_to, x.text) for x in threads.collect())
    assert got == [
        (1, 0, 1, None, "Hello there\nfriend"), (1, 1, 2, 1, "Hi!"), (1, 2, 3, 2, "How are you?"), (1, 3, 8, 3, "Fine"),
        (4, 0, 4, None, "Hello there\nfriend"), (4, 1, 5, 4, "yes?"), (6, 0, 6, None, ""), (7, 0, 7, None, "what"),
    ]


def test_replies_link_to_the_nearest_quoted_message_that_exists(spark):
    messages = [  # made-up mail: the nearest quoted text is unknown, left out or blank
        (1, "a", "first words"), (2, "b", "> first words\n\nsecond words"), (3, "c", ">> second words\n> never sent\n\nthird"),
        (4, "d", "> > > first words\n> > second words\n\nfourth"), (5, "e", ">>> first words\n>> never sent\n> \n\nfifth"),
    ]
    threads = quotations.link_quotations(spark.createDataFrame(messages, "message_id long, role string, text string"))
    assert {x.message_id: (x.conversation_id, x.reply_to) for x in threads.collect()} == {1: (1, None), 2: (1, 1), 3: (1, 2), 4: (1, 2), 5: (1, 1)}


def test_long_conversations_keep_together(spark):
    def mail(i, length):  # made-up mail: each message quotes the one before it
        return f"> note {i - 1}\nnote {i}" if i % length else f"note {i}"

    messages = [(i, "a", mail(i, 50 if i < 100 else 5)) for i in range(200)]
    threads = quotations.link_quotations(spark.createDataFrame(messages, "message_id long, role string, text string"))
    starts = {i: i - i % (50 if i < 100 else 5) for i in range(200)}
    assert {x.message_id: (x.conversation_id, x.position) for x in threads.collect()} == {i: (x, i - x) for i, x in starts.items()}
    assert quotations.link_quotations(spark.createDataFrame([], "message_id long, role string, text string")).count() == 0
