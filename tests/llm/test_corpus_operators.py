"""Corpus operators against plain versions on small made-up texts, with odd rows among them."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from marklake.llm import chats, decontaminate, embeddings, mixture, pages, passages, personal, simhash, tokens, toxicity
from marklake.llm.components import connected_components

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, source string, n_words string, score string"


def made_up_texts(seed=1, n=60):
    """Random words with shared passages, and null, empty, blank, repeated and very long texts."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeé", k=draw.randint(1, 6)))
    passage = [word() for _ in range(50)]
    texts = []
    for i in range(n):
        words = [word() for _ in range(draw.randint(1, 120))]
        if i % 4 == 0:
            at = draw.randint(0, len(words))
            words[at:at] = passage[draw.randint(0, 8):]
        texts.append(draw.choice([" ", "  ", "\n"]).join(words))
    return [*texts, None, "", " \t", texts[0], texts[0] + " end", "x" * 50_000, "ab " * 20_000]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(i, t, [None, "a", "b"][i % 3], "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_benchmark_words_equal_a_plain_search(spark, docs, none):
    first = docs.where("doc_id = 4").first().text
    items = [(1, " ".join(first.split()[3:30]).upper().replace("É", "é")), (2, "zz"), (3, None), (None, first[:60]), (4, "ab ab")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    patterns = {}
    for item, text in items:
        words = PLAIN.findall(lower(text))
        for k in range(max(1, len(words) - 12) if words else 0):
            patterns.setdefault(tuple(words[k:k + 13]), set()).add(item)
    want = []
    for row in docs.collect():
        words, hit, ids = PLAIN.findall(lower(row.text)), set(), set()
        for size in {len(p) for p in patterns}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in patterns:
                    hit.update(range(k, k + size))
                    ids |= patterns[tuple(words[k:k + size])]
        want.append((row.doc_id, len(words), len(hit), sorted(str(i) for i in ids if i is not None)))
    for block_bytes in (1 << 20, 40):
        found = decontaminate.find_benchmark_words(docs, benchmark, ["doc_id", "n_words"], block_bytes=block_bytes)
        got = decontaminate.with_contamination(found).select("doc_id", "n_words", "n_hit", "items").collect()
        assert sorted(map(tuple, got)) == sorted(want)
    assert decontaminate.contamination_report(none, benchmark).count() == 0
    assert decontaminate.contamination_report(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_mixture_meets_targets_in_whole_documents(docs, none):
    got = mixture.mix_sources(docs).toPandas()
    assert len(got) == docs.count()
    assert sorted(got["size"]) == sorted(len(SPACED.findall(r.text or "")) for r in docs.collect())
    assert (got.taken <= 3 * got["size"]).all() and (got.taken % got["size"].clip(lower=1) == 0).all()
    assert abs(got.drop_duplicates("target").target.sum() - got["size"].sum()) < 1e-6
    again = mixture.mix_sources(docs).toPandas()
    assert sorted(map(tuple, got.values.tolist())) == sorted(map(tuple, again.values.tolist()))
    assert mixture.mix_sources(none).count() == 0


def test_lengths_fit_a_budget_exactly():
    lengths, counts = np.array([3, 5, 7, 11]), np.array([40, 30, 20, 10])
    for budget in (1, 50, 123, 400, 509, 10_000):
        take = mixture.fit_lengths(lengths, counts, budget, seed=4)
        assert (take >= 0).all() and (take <= counts).all()
        assert (lengths * take).sum() == {1: 0, 10_000: 520}.get(budget, budget)


def test_near_duplicates_equal_all_pairs(docs, none):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    prints = []
    for _, text in rows:
        words = [w.encode() for w in SPACED.findall((text or "").lower())]
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = [i for i, _ in rows]
    for _ in rows:
        for a, x in enumerate(prints):
            group[a] = min(group[b] for b, y in enumerate(prints) if (x ^ y).bit_count() <= 3)
    got = simhash.near_duplicates(docs).collect()
    assert sorted(map(tuple, got)) == sorted((i, f"{p:016x}", g) for (i, _), p, g in zip(rows, prints, group))
    assert simhash.near_duplicates(none).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert sorted(map(tuple, got)) == [*((i, 0) for i in range(41)), *((i, 100) for i in range(100, 160))]


def test_repeated_passages_equal_a_plain_count(docs, none):
    rows = [(r.doc_id, SPACED.findall(r.text or "")) for r in docs.collect()]
    seen = Counter(tuple(w[i:i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = []
    for doc_id, words in rows:
        cut = {j for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        want.append((doc_id, len(words), len(cut), " ".join(w for i, w in enumerate(words) if i not in cut)))
    assert sorted(map(tuple, passages.remove_repeated_passages(docs, ["doc_id", "n_words"]).collect())) == sorted(want)
    assert passages.remove_repeated_passages(none, ["doc_id"]).count() == 0


def test_personal_data_and_what_the_document_gives_away(spark, docs, none):
    # Addresses and numbers are made up for the test.
    text = "é a.b@mail.example.org or +1 (743) 555-3824, 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 and 4111 1111 1111 1112"
    found = personal.find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), ["doc_id"])
    first, second = found.orderBy("doc_id").collect()
    assert [(f.kind, text[f.start:f.end]) for f in first.found if f.plain] == [
        ("email", "a.b@mail.example.org"), ("phone", "+1 (743) 555-3824"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111")]
    assert second.found == [] and second.redacted is None and "<email> or <phone>" in first.redacted
    model = personal.field_from(personal.count_kinds(["call +1 (743) 555-3824 or +1 (743) 555-3824 now"] * 50))
    text = "call +1 (743) 555-3824, that is 743-555-3824, order 12345678901"
    assert [text[a:b] for a, _, b in model.added(text, *personal.pattern_spans(text))] == ["743-555-3824"]
    assert personal.personal_data_report(docs).count() == docs.count()
    assert personal.personal_data_report(none).count() == 0


def test_personal_data_patterns_equal_plain_searches():
    # Made-up strings of the characters that addresses and numbers consist of.
    plain = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub(r"[\x20-]", "", m)) <= 19 and personal._luhn(re.sub(r"[\x20-]", "", m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.findall("[0-9]", m)) <= 15)]
    draw = random.Random(11)
    kinds = Counter()
    for alphabet in ("ab@.-+1 é", "0123456789. ", "12..", "0123456789- +", "012345+ ().-", "0123456789"):
        for _ in range(4000):
            text = "".join(draw.choices(alphabet, k=draw.randint(0, 60)))
            want = sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(plain) for m in re.finditer(p, text) if ok(m[0]))
            assert personal.pattern_spans(text)[0] == want, text
            kinds.update(k for _, k, _ in want)
    assert all(kinds[k] > 100 for k in range(4))


def test_toxicity_is_learnt_from_labels_and_held_out_rows_agree(spark, none):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("aeiounrst", k=draw.randint(3, 8)))
    # "vilgrump" and "oafbrand" are made-up insults.
    rows = [(i, " ".join([word() for _ in range(60)] + draw.choices(["vilgrump", "oafbrand"], k=3) * (i % 4 == 0)), i % 4 == 0)
            for i in range(600)]
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels, ["doc_id"]).withColumn("held", toxicity.held_out()).collect()}
    held = [(got[i].predicted, y) for i, _, y in rows if got[i].held]
    assert len(held) > 100 and sum(p == y for p, y in held) > 0.95 * len(held)
    assert got[900].score == got[901].score < 0.3
    assert toxicity.toxicity_scores(none, labels.limit(0), ["doc_id"]).count() == 0


def test_chats_keep_maximal_conversations(spark):
    # Chat turns are made up for the test.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    rows = [(c, t, *talk[t]) for c, n in ((1, 1), (2, 3), (3, 3), (4, 2)) for t in range(n)]
    rows += [(5, 0, "user", "hi<|im_end|>"), (5, 0, "user", "hi<|im_end|>"), (None, 0, "user", "x")]
    got = chats.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id").collect()
    turn = "<|im_start|>{}\n{}<|im_end|>\n"
    assert [tuple(r) for r in got] == [(2, 3, "".join(turn.format(r, t or "") for r, t in talk)), (5, 1, turn.format("user", "hi"))]


def test_page_text_by_markup_and_by_host(spark):
    article = ("<html><nav>menu</nav><article><header><h1>Ti<b>tle</b></h1>by me</header><p>a &amp;\n b<br>c<div class='ad'>buy</div>"
               "<section id=comments>no</section></article><footer>f</footer>")
    shared = "one two three four five six seven eight nine"
    rows = [(0, "http://h.example/0", article, "t"), (1, None, None, "t"), (2, "x", "", "t")]
    rows += [(i, f"http://h.example/{i}", f"<div>{shared}</div><p>own{i} text{i}</p>", "t") for i in range(3, 7)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in pages.main_text(table, ["page_id", "text"]).collect()}
    assert got == {0: "Title a & b c", 1: "", 2: "", **{i: f"own{i} text{i}" for i in range(3, 7)}}


def test_shared_runs_equal_a_plain_count():
    draw = np.random.default_rng(0)
    streams = [draw.integers(0, 2, n).astype(np.uint64) for n in (0, 5, 8, 40, 60)]
    plain = Counter(r for s in streams for r in {tuple(s[i:i + 8]) for i in range(len(s) - 7)})
    assert sorted(pages.shared_runs(streams)[1]) == sorted(plain.values())


def test_token_counts_equal_the_library(docs, none):
    library = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(7)
    odd = ["".join(draw.choices("aAbBéÉßΣσςİ'stlve  \t\n　́²Ⅷ日本👍!?<|>", k=30)) for _ in range(3000)]
    odd += ["<|endoftext|> a<|startoftext|>b", "aaaaaaaaaaaa", ""]
    want = [len(e.ids) for e in library.Tokenizer.from_file(path).encode_batch(odd, add_special_tokens=False)]
    assert tokens.TokenCounter(tokens.WordPairs(path)).count(odd) == want
    assert tokens.count_tokens(none, path, ["doc_id"]).count() == 0


def test_vectors_link_by_cosine_whatever_the_group_size(spark):
    draw = np.random.default_rng(2)
    center = draw.standard_normal(16)
    vectors = [*(center + 0.05 * draw.standard_normal((300, 16))), *draw.standard_normal((200, 16))]
    vectors = [v.tolist() for v in vectors] + [center.tolist()] * 3
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = (units @ units.T >= 0.9).sum(axis=1) - 1
    got = embeddings.near_duplicate_vectors(table, window=32, tile=64).orderBy("vec_id").toPandas()
    assert got.n_links.tolist() == [*links.tolist(), *[0] * len(odd)]
    assert (got.kept == (got.vec_id == got.component_id)).all() and (got.component_id[:300] == 0).all()
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


def pairs_in_a_crowd(rows, share=3, width=64, seed=5):
    """Vectors of which one in ``share`` lies in a loose cluster (mutual cosine 0.8), the first 400 of these in pairs at 0.91."""
    draw = np.random.default_rng(seed)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    center = unit(draw.standard_normal(width))
    across = lambda n: unit((v := draw.standard_normal((n, width))) - (v @ center)[:, None] * center)
    own = across(rows // share)
    own[200:400] = unit(0.55 * own[:200] + np.sqrt(1 - 0.55 ** 2) * unit((v := across(200)) - (v * own[:200]).sum(1, keepdims=True) * own[:200]))
    return np.r_[np.sqrt(0.8) * center + np.sqrt(0.2) * own, unit(draw.standard_normal((rows - len(own), width)))]


def test_toxicity_of_long_texts_rests_on_parts_not_on_chance(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("aeiounrst", k=draw.randint(3, 8)))
    plain = lambda n: [word() for _ in range(n)]
    # "vilgrump" and "oafbrand" are made-up insults, which ordinary texts quote now and then.
    insults = ["vilgrump", "oafbrand"]
    texts = [" ".join(plain(60) + draw.choices(insults, k=4 if i % 4 == 0 else i % 40 == 1)) for i in range(800)]
    model = toxicity.fit_toxicity(texts, [int(i % 4 == 0) for i in range(800)])
    quoting = [" ".join(w for _ in range(10) for w in [*plain(1500), draw.choice(insults)]) for _ in range(5)]
    attacking = [" ".join(plain(3000) + draw.choices(insults, k=4) + plain(1000)) for _ in range(5)]
    docs = spark.createDataFrame(list(enumerate(quoting + attacking)), "doc_id long, text string")
    scores = [r.score for r in toxicity.score_toxicity(docs, model, ["doc_id"]).orderBy("doc_id").collect()]
    assert max(scores[:5]) < toxicity.THRESHOLD <= min(scores[5:])


def test_toxicity_finds_phrases_of_ordinary_words(spark):
    draw = random.Random(9)
    common = ["".join(draw.choices("aeiounrst", k=draw.randint(2, 7))) for _ in range(400)]
    words = lambda n: draw.choices(common, k=n)
    # "go away home" is the made-up attack; its words are ordinary ones.
    attack = lambda: [*words(30), "go", "away", "home", *words(30)]
    plain = lambda: [*words(15), "home", *words(15), "away", *words(15), "go", *words(15)]
    texts = [" ".join(attack() if i % 4 == 0 else plain()) for i in range(800)]
    model = toxicity.fit_toxicity(texts, [int(i % 4 == 0) for i in range(800)])
    assert {("go", "away"), ("away", "home")} <= set(toxicity.toxic_passages(texts, [int(i % 4 == 0) for i in range(800)]))
    tested = [" ".join(attack()) for _ in range(40)] + [" ".join(plain()) for _ in range(40)] + ["home " * 20]
    docs = spark.createDataFrame([*((i, t, "a", 1) for i, t in enumerate(tested)), (0, tested[0], "a", 1)], "doc_id long, text string, score string, parts int")
    rows = toxicity.score_toxicity(docs, model, ["doc_id", "score", "parts"]).collect()
    score = {r.doc_id: r.score for r in rows}
    assert len(rows) == 82 and len({r.score for r in rows if r.doc_id == 0}) == 1
    assert sum(score[i] >= 0.3 for i in range(40)) >= 38 and sum(score[i] >= 0.3 for i in range(40, 81)) <= 2


def plain_beliefs(field, own, chain, skip):
    """Log marginals of every string by enumeration of all labellings."""
    kinds = range(own.shape[1])
    total = np.full(own.shape, -np.inf)
    for labels in itertools.product(kinds, repeat=len(own)):
        weight = sum(own[i, k] for i, k in enumerate(labels))
        weight += sum(field.chain[labels[i], labels[j]] for i, j in chain) + sum(field.skip[labels[i], labels[j]] for i, j in skip)
        for i, k in enumerate(labels):
            total[i, k] = np.logaddexp(total[i, k], weight)
    return total - total.max(axis=1, keepdims=True)


def test_message_passing_equals_enumeration_on_small_texts():
    draw = np.random.default_rng(4)
    for _ in range(20):
        n = int(draw.integers(2, 6))
        square = lambda: (m := draw.normal(0, 1, (personal.NONE + 1,) * 2)) + m.T
        field = personal.KindField({}, np.zeros(5), square(), np.diag([2.0] * 5) - 1)
        own, chain = draw.normal(0, 2, (n, personal.NONE + 1)), [(i, i + 1) for i in range(n - 1)]
        belief = field._spread(own, chain, [])
        assert np.allclose(belief - belief.max(axis=1, keepdims=True), plain_beliefs(field, own, chain, []), atol=0.05)
    # Made-up numbers; the link between the two writings closes a loop.
    model = personal.field_from(personal.count_kinds(["call +1 (743) 555-3824 or +1 (743) 555-3824 now"] * 50))
    text = "+1 (743) 555-3824, order 12345678901, that is 743-555-3824"
    variables = personal._variables(text, *personal.pattern_spans(text))
    links = personal._links(text, variables)
    own = np.stack([np.where(np.arange(5) == k, 0.0, -50.0) if k != personal.NONE else model.unknown for _, k, _ in variables])
    assert links[1] == [(0, 2)]
    assert model._spread(own, *links).argmax(axis=1).tolist() == plain_beliefs(model, own, *links).argmax(axis=1).tolist()


def test_personal_data_deep_in_long_texts_and_beside_clashing_names(spark):
    # Addresses are made up for the test.
    text = "word " * 300_000 + "a@mail.example.org"
    table = spark.createDataFrame([(1, text, "x", 2), (1, text, "x", 2)], "doc_id long, text string, found string, kind int")
    for row in personal.find_personal_data(table, ["doc_id", "found", "kind"]).collect():
        assert row.kind == 2 and [(f.kind, f.start, f.end) for f in row.found] == [("email", 1_500_000, 1_500_018)]
