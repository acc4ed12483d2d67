"""Token groups against both tokenizers run over whole texts."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docpool.llm import token_alignment as T

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs the tokenizers' files")
SAMPLES = ["it's", "Été", "日本語の文章です", "12345,67", "🙂🙂", "x́", "...", "<s>", "<|endoftext|>", "<0x41>", "naïve", "​",
           "we'll", "a_b", " ", "tab\tend", "\r\n", "́", "ﬁ", "　", "\x1c", "’s", "ß" * 9]


def made_up(rnd):
    joints = [" ", " ", " ", "  ", "\n", " \n ", "", "   "]
    return "".join(rnd.choice(SAMPLES) + rnd.choice(joints) for _ in range(rnd.randrange(1, 40)))


def whole(pair, text):
    """Groups and links of a text that is encoded in one go."""
    found = next(pair.tokens([text])) if text else None
    if found is None:
        return 0, 0, "", Counter()
    groups, links, rest = T.align(*found, pair.known_a, pair.known_b)
    assert rest == ("", "")
    return len(found[0]), len(found[1]), ";".join(map("|".join, groups)), Counter(links)


def test_groups_equal_those_of_whole_texts(spark):
    rnd, pair = random.Random(4), T.TokenPair(FOLDER)
    texts = [made_up(rnd) for _ in range(300)] + [None, "", " ", "▁", "a ▁ b", "nul\x00l", "word " * 3000, "unbroken" * 2000]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    want = [(i // 2, *whole(pair, t)) for i, t in enumerate(texts)]
    assert sum(w[1] > 0 for w in want) > 300
    counts = sum((w[4] for w in want), Counter())
    most = Counter()
    for link, n in counts.items():
        most[link % (1 << 32)] = max(n, most[link % (1 << 32)])
    for size in (1 << 16, 25):  # with the small size nearly every text is joined from fragments
        groups = T.token_groups(docs, FOLDER, piece_chars=size)
        got = [(r.doc_id, r.n_a, r.n_b, r.groups, sum((Counter({x.pair: x.n}) for x in r.links), Counter())) for r in groups.collect()]
        assert sorted(got, key=str) == sorted(want, key=str)
        scored = [tuple(r) for r in T.score_links(groups).select("doc_id", "groups", "n_links", "n_best", "count_sum").collect()]
        assert sorted(scored) == sorted(
            (d, g, sum(c.values()), sum(n for x, n in c.items() if counts[x] == most[x % (1 << 32)]),
             sum(n * counts[x] for x, n in c.items())) for d, _, _, g, c in want)
    assert T.score_links(T.token_groups(docs.limit(0), FOLDER)).count() == 0


def test_fragments_may_be_cut_anywhere_and_joined_in_any_order(spark):
    rnd = random.Random(8)
    rows, want = [], []
    for _ in range(40):
        sizes_a, sizes_b = ([rnd.randrange(1, 4) for _ in range(60)] for _ in "ab")
        ends = [[sum(s[:i + 1]) for i in range(60)] for s in (sizes_a, sizes_b)]
        stop = max(set(ends[0]) & set(ends[1]), default=0)
        a, b = ([i for i in range(60) if e[i] <= stop] for e in ends)
        cuts = sorted(rnd.randrange(stop + 1) for _ in range(2))
        known_a, known_b = ([(str(i), n) for i, n in enumerate(s)] for s in (sizes_a, sizes_b))
        parts = []
        for low, high in zip([0, *cuts], [*cuts, stop]):  # the tokens that end in each byte range
            x, y = ([i for i in t if low < e[i] <= high] for t, e in ((a, ends[0]), (b, ends[1])))
            starts = [max([0, *(v for v in e if v <= low)]) for e in ends]
            groups, _, left = T.align(x, y, known_a, known_b, *starts)
            parts.append(T.fragment(groups, left))
        rows.append(parts)
        want.append(T.fragment(T.align(a, b, known_a, known_b)[0], ("", "")))
    x, y, z = (F.col(c) for c in "xyz")
    made = spark.createDataFrame(rows, f"x {T.FRAGMENT}, y {T.FRAGMENT}, z {T.FRAGMENT}")
    for joined in (T.join_fragments(T.join_fragments(x, y), z), T.join_fragments(x, T.join_fragments(y, z))):
        assert [r[0].asDict() for r in made.select(joined).collect()] == want
