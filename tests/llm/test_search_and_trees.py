"""Lexical search, shared openings and main texts of pages against brute-force versions and hand-made pages."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from creditlens.llm import jobs, lexical_search, main_text, prefix_trie

WORDS = "alpha Beta gamma delta eps x1 é the of".split()


def _terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def _slow_ranks(docs, items, k):
    held = [(i, Counter(_terms(text))) for i, text in docs]
    filled, total = sum(bool(x) for _, x in held), sum(x.total() for _, x in held)
    found = []
    for name, text in items:
        scores = []
        for i, terms in held:
            m, score = 75 + 25 * terms.total() * filled // max(1, total), 0
            for term in _terms(text):
                df = sum(term in x for _, x in held)
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * df + 1)))
                score += weight * (10**9 * terms[term] // (1000 * terms[term] + 12 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("block", [40, 1 << 20])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    rng = random.Random(11)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(40))) for _ in range(150)]
    texts += [texts[3]] * 30 + [None, "", "--", "the,the;THE_the", "unrelated", "alpha " * 9000, "\xa0alpha　"]
    docs = [*enumerate(texts), (None, "alpha beta"), (7, "gamma gamma"), (7, "gamma gamma")]
    items = [("a", "alpha beta The the"), ("b", "é x1-delta"), (None, "gamma"), ("none", None), ("signs", "?!"), ("a", "eps"), ("far", "zzz alph")]
    found = lexical_search.rank_documents(
        spark.createDataFrame([(*x, "kept") for x in docs], "doc_id long, text string, score string").repartition(5),
        spark.createDataFrame([(*x, 1) for x in items], "item_id string, text string, rank int"),
        k=6,
    )
    assert sorted(map(tuple, found.collect()), key=str) == _slow_ranks(docs, items, 6)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "alpha")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "alpha")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def _slow_tree(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def under(path):
        return [path, *(y for x in children[path] for y in under(x))]

    rows = []
    for path, ids in members.items():
        nodes = under(path)
        spared = sum((len(members[x]) - 1) * len(x[-1][1]) for x in nodes if x)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        leaves = sum(not children[x] for x in nodes)
        rows.append((min(ids), len(path), parent, len(ids), len(children[path]), leaves, spared, sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("ids", [2, 1000])
def test_tree_equals_comparing_all_openings(spark, monkeypatch, ids):
    monkeypatch.setattr(prefix_trie, "IDS", ids)
    rng = random.Random(12)  # made-up chats over few turns, so that many begin alike
    turns = [("user", "hi"), ("bot", "hi"), ("user", "é" * 9), ("", "")]
    chats = {i: tuple(rng.choice(turns) for _ in range(rng.randrange(6))) for i in range(120)}
    chats |= {i: (turns[0], turns[1]) for i in range(120, 200)} | {200: (turns[2],) * 300, 201: (turns[2],) * 280}
    rows = [(i, None, None, None, 5) for i in chats]
    rows += [(i, k, role or None, text or None, 5) for i, chat in chats.items() for k, (role, text) in enumerate(chat)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", 5)], "conv_id long, position int, role string, text string, depth int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several shards
    try:
        found = prefix_trie.shared_openings(table.repartition(4)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, found), key=str) == _slow_tree(chats)


def test_trees_without_turns(spark):
    table = spark.createDataFrame([(4, None, None, None), (3, None, None, None)], "conv_id long, position int, role string, text string")
    assert [tuple(x) for x in prefix_trie.shared_openings(table).collect()] == _slow_tree({3: (), 4: ()})
    assert prefix_trie.shared_openings(table.limit(0)).count() == 0


def test_parentheses_close_where_their_subtree_ends():
    rng, opens, depth = random.Random(13), [True], 1
    while depth:
        opens.append(len(opens) < 3000 and (depth == 1 or rng.random() < 0.55))
        depth += 1 if opens[-1] else -1
    stack, pairs = [], {}
    for i, x in enumerate(opens):
        if x:
            stack.append(i)
        else:
            pairs[stack.pop()] = i
    tree = prefix_trie.Parentheses(np.array(opens))
    places = np.flatnonzero(tree.opens)
    assert dict(zip(places.tolist(), tree.find_close(places).tolist())) == pairs


ARTICLE = "<h1>A title</h1><p>First   words &amp; more<br>of <b>it.</b><p>Second\n one, quite long as paragraphs go.<ul><li>one<li>two</ul>"
READ = "A title\nFirst words & more of it.\nSecond one, quite long as paragraphs go.\none\ntwo"
# Made-up pages: every kind of furniture around and inside the article, in several ways of building pages.
AROUND = "<header><h2>Site name</h2></header><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies.</div>{}<footer>&copy; me</footer>"
INSIDE = "<aside>See also</aside><form>Name <input></form><div class=ad>Buy now</div><script>var x='<p>no</p>'</script><section id=comments><p>{}</p></section>"


@pytest.mark.parametrize(
    "body",
    [
        AROUND.format(f"<article>{ARTICLE}{INSIDE.format('I disagree. ' * 40)}</article>"),
        AROUND.format(f"<div class='wrap has-sidebar'><div class='post-17 entry'>{ARTICLE}</div><div class=sidebar>Popular posts</div></div>"),
        AROUND.format(f"<main><header>{ARTICLE.replace('<p>', '</header><p>', 1)}{INSIDE.format('First!')}</main>"),
        f"<article>{ARTICLE}",
        ARTICLE,
    ],
)
def test_articles_are_read_without_their_surroundings(spark, body):
    page = f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}"
    rows = [(i, f"http://Host.example/{i}", page, "kept") for i in range(3)] + [(9, None, page, "kept")]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()
    assert [(x.host, x.text) for x in found] == [("kept", READ)] * 4


def test_pages_of_a_host_agree_on_the_container(spark):
    def page(i, article, extra):
        return (i, f"https://u@a.example:80/{i}", f"<body><div class='story n{i}'><p>{article}</p></div><div class=other><p>{extra}</p></div>")

    rows = [page(i, f"story {i} " * 20, "short") for i in range(30)] + [page(30, "tiny", "a long list of other things " * 20)]
    rows += [(31, "https://a.example/x", "<body><section><p>another layout</p></section>"), (32, "https://a.example/y", None), (33, "b", ""), (33, "b", "")]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [x.text for x in found] == [*((f"story {i} " * 20).strip() for i in range(30)), "tiny", "another layout", "", "", ""]
    assert main_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_jobs_return_their_columns(spark, scratch_dir):
    spark.createDataFrame([(1, "u", "<p>é&nbsp;b")], "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    assert [tuple(x) for x in jobs.page_texts(spark, scratch_dir).collect()] == [(1, "u", "é b", 3)]
    spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(5, "B")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert [tuple(x) for x in jobs.item_search(spark, scratch_dir).collect()] == _slow_ranks([(1, "a b"), (2, None)], [(5, "B")], 20)
