"""Text operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import struct
import time

import numpy as np
import pyarrow as pa
import pytest

from cinelake.llm import (
    bpe, decontamination, elias_fano, language_model, main_text, near_duplicates, quality_classifier, quality_rules, tool_calls, toxicity,
    web_archive,
)
from cinelake.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Random words with edited copies, repeated rows, null, empty, wordless, short and long texts."""
    r = random.Random(3)
    vocabulary = ["".join(r.choices("abcdeé", k=r.randint(1, 7))) for _ in range(400)]
    rows = []
    for i in range(60):
        own = r.choices(vocabulary, k=r.randint(30, 120))
        rows.append((10 * i, " ".join(own), "en"))
        for k in range(i % 4):
            copy = own.copy()
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = r.choice(vocabulary)
            rows.append((10 * i + k + 1, "\t".join(copy).upper() if k == 2 else " ".join(copy), None))
    odd = [None, "", " \n\t ", "one", "ONE", "two words", "a b c d", "x y z", "a b c a b c a b c", "$$ | <p>\nsame\nsame\n\nsame"]
    rows += [(1000 + i, t, "fr") for i, t in enumerate(odd)]
    return [*rows, rows[0], (None, "a row without an id", "en"), (2000, "long " * 30000 + "end", "de")]


def test_near_duplicates_match_brute_force(spark, texts):
    rows = [t for t in texts if t[0] is not None]
    sets = []
    for _, text, _ in rows:
        w = words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = collections.defaultdict(lambda: math.inf)
    for g, (i, _, _) in zip(group, rows, strict=True):
        least[g] = min(least[g], i)
    expected = sorted((i, len(s), least[g]) for g, s, (i, _, _) in zip(group, sets, rows, strict=True))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS))
    assert sorted(map(tuple, found.collect())) == expected


def test_one_document_of_each_group_stays(spark, texts):
    docs = spark.createDataFrame(texts, DOCS)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    groups = near_duplicates.near_duplicate_groups(docs.where("doc_id IS NOT NULL"))
    with_words = groups.where("n_shingles > 0").select("component_id").distinct().count()
    assert kept.where("doc_id IS NOT NULL AND trim(text) <> '' AND text <> ' \n\t '").count() == with_words


def test_blocks_cut_into_parts_lose_no_link(spark, texts, monkeypatch):
    docs = spark.createDataFrame([t for t in texts if t[0] is not None], DOCS)
    whole = sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 2)
    assert sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect())) == whole


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 120), 100), 200: 200, 201: 200}


def test_quality_counts_match_brute_force(spark, texts):
    found = collections.Counter(
        (x["doc_id"], x["n_words"], x["word_chars"], x["n_symbols"], x["n_dup_lines"], x["n_repeat_words"], x["base_failed"])
        for x in quality_rules.apply_rules(spark.createDataFrame(texts, DOCS)).collect()
    )
    expected = collections.Counter()
    for i, text, _ in texts:
        text, w = text or "", WORD.findall(text or "")
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        n = collections.Counter(windows)
        again = len({k + d for k, x in enumerate(windows) if n[x] > 1 for d in range(3)})
        counts = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), again)
        expected[(i, *counts, len(w) < 50 or 100 * again > 50 * len(w))] += 1
    assert found == expected


def test_encoding_matches_the_tokenizer(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    extra = ["<|endoftext|>It's 42! ΣΑΣ", "aaaaaaaaaaaaaaa hahahahaha", "é é \x1c!\x1c", "don't WE'LL ½² 😀👩‍👧"]
    docs = spark.createDataFrame(texts + [(3000 + i, t, None) for i, t in enumerate(extra)], DOCS)
    for row in bpe.encode_texts(docs, path).collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(row['ids']) // 4}I", row["ids"])) == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_language_model_base_scores_and_sums(spark, texts):
    train, docs = texts[:120], spark.createDataFrame([t for t in texts if t[0] is not None], DOCS)
    counts = collections.Counter(w for _, t, _ in train for w in [*words(t), None])
    total, distinct = sum(counts.values()), len(counts)
    model = language_model.train(spark.createDataFrame(train, DOCS))
    for row in language_model.score(docs, model).collect():
        own = [*words(row["text"]), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert row["base_score"] == pytest.approx(base) and row["train_tokens"] == total
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))


def test_every_repeated_ngram_counts_in_scores(spark, texts, monkeypatch):
    """Scores match a smoothed trigram model worked out in full, also for words far below a corpus's common ones."""
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 50_000)
    rare = "seldom seen phrase here"
    train = [*texts[:120], (1, rare, None), (2, rare, None), (3, "filler " * 400_000, None)]
    streams = [[None, *words(t), None] for _, t, _ in train]
    one = collections.Counter(w for s in streams for w in s[1:])
    two = collections.Counter(p for s in streams for p in zip(s, s[1:]))
    three = collections.Counter(t for s in streams for t in zip(s, s[1:], s[2:]))
    two, three = ({k: n for k, n in c.items() if n >= 2} for c in (two, three))
    kept = collections.Counter()
    for counts in (two, three):
        for k, n in counts.items():
            kept[k[:-1]] += n - 0.75
    total, distinct = sum(one.values()), len(one)

    def p(w, *context):
        if not context:
            return (one[w] + 0.5) / (total + 0.5 * (distinct + 1))
        counts, uses = (two, one[context[0]]) if len(context) == 1 else (three, two.get(context, 0))
        own = max(counts.get((*context, w), 0) - 0.75, 0)
        return own / uses + (1 - kept[context] / uses) * p(w, *context[1:]) if uses else p(w, *context[1:])

    for context in ((None,), ("seldom",), ("seldom", "seen"), (None, words(texts[0][1])[0])):
        assert sum(p(w, *context) for w in one) + p("unseen", *context) == pytest.approx(1)
    model = language_model.train(spark.createDataFrame(train, DOCS))
    asked = [*(t for t in texts if t[0] is not None and len(t[1] or "") < 10_000), (9000, rare, None), (9001, "an unseen phrase here", None)]
    for row in language_model.score(spark.createDataFrame(asked, DOCS), model).collect():
        s = [None, *words(row["text"]), None]
        expected = math.log10(p(s[1], None)) + sum(math.log10(p(w, u, v)) for u, v, w in zip(s, s[1:], s[2:]))
        assert row["score"] == pytest.approx(expected, abs=0.001 * len(s))


def test_elias_fano_reads_and_finds():
    r = np.random.default_rng(1)
    for values in ([], [0], [5, 5, 5], np.sort(r.integers(0, 10**9, 3000)), np.arange(500)):
        coded = elias_fano.EliasFano(np.array(values, np.int64))
        assert coded.get(np.arange(len(values))).tolist() == list(values)
        asked = np.concatenate([values, r.integers(0, 2 * 10**9, 50)]).astype(np.int64)
        assert coded.successor(asked).tolist() == np.searchsorted(values, asked).tolist()


def test_archives_round_trip_and_lookup(spark, tmp_path):
    long = "<p>" + "ä" * 100
    pages = [(3, "http://b.a.com/x", long), (1, "https://www.a.com/", long), (2, None, None), (5, "http://z.org/1\r\n\r\nWARC/1.1", "short"), (4, "http://a.com/", "short"), (None, "http://n.org/", long)]
    index = web_archive.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path))
    found = {r["page_id"]: r for r in web_archive.read_captures(index, str(tmp_path)).collect()}
    for i, _, html in pages:
        body, revisit = (html or "").encode(), html == long and i != 1
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
        assert (found[i]["record_type"], found[i]["refers_to"]) == (("revisit", 1) if revisit else ("response", None))
    hits = web_archive.find_captures(spark, str(tmp_path), ["http://A.com/#top", "http://none.net/"])
    assert sorted(r["page_id"] for r in hits.collect()) == [1, 4]


def test_main_text_of_unseen_layouts(spark):
    trees = main_text.train(spark, 500)
    page = (
        '<body><div class="cookie-notice">We use cookies.</div><nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1>'
        "<p>First  part,<br>with   <b>bold</b> words.<p>Second part, not closed. And more.<script>x='</p>'</script></article>"
        '<div id="comments"><p>Nice article, thanks a lot.</p></div><footer>&copy; Site</footer>'
    )
    text = "A & B\nFirst part, with bold words.\nSecond part, not closed. And more."
    framed = page.replace("<body>", '<body><form action="/" method="post"><input type="hidden" value="x">') + "</form>"
    cut = page.replace("with ", "<script>1</script>with <svg><path/></svg><noscript>none</noscript>").replace("not ", "<button>Share</button>not ")
    small = page.replace("</article>", "</article><form><p>Ask us anything, today or tomorrow.</p></form>")
    deep = "<div>" * 10_000 + page
    spans = page.replace("First", "<span>" * 10_000 + "First")
    made = [page, None, "", framed, cut, small, deep, spans]
    rows = spark.createDataFrame(list(enumerate(made)), "page_id bigint, html string")
    found = dict(map(tuple, main_text.extract(rows, trees).collect()))
    assert found == {i: "" if i in (1, 2) else text for i in range(8)}


def test_leaks_are_found_despite_edits(spark, texts):
    r = random.Random(9)
    item = ["".join(r.choices("qwxyz", k=6)) for _ in range(40)]
    edited = [w if i % 6 else "changed" for i, w in enumerate(item)]
    docs = spark.createDataFrame([*texts, (5001, "before " * 30 + " ".join(item), "en"), (5002, " ".join(edited) + " after", "en"), (5003, " ".join(item[:10]), "en")], DOCS)
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id bigint, text string")
    found = {(x["doc_id"], x["item_id"]): (x["first_word"], x["last_word"]) for x in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(5001, 7), (5002, 7)} and found[5001, 7] == (30, 69)
    assert docs.count() - decontamination.remove_leaked(docs, benchmark).count() == 2


def test_lexicon_automaton_counts_edits():
    lexicon = toxicity.Lexicon(["grumble$", "snarf", "zonk$"])
    assert [lexicon.match(w) for w in ("grumble", "grumbel", "grmble", "grumbles", "snarfing", "snarg", "zonk", "zonks", "z0nk", "zoonks")] == [0, 3, 1, 1, 0, 3, 0, 1, 1, 3]
    assert toxicity.Lexicon(["zonk$"], frozenset(["honk"])).match("honk") == 3


def test_rare_terms_enter_the_lexicon():
    import pandas as pd

    prefixes = pd.DataFrame({"prefix": ["grumble$", "snarf$", "chance$"], "toxic": [900, 12, 5], "clean": [0, 0, 0]})
    assert toxicity.choose_entries(prefixes, 2_000, 18_000, 100_000) == ["grumble$", "snarf$"]


def test_near_copies_are_learned_from_once(spark):
    r = random.Random(4)
    base, other = ([str(r.random()) for _ in range(300)] for _ in range(2))
    half = base[:150] + other[:150]
    texts = [(3, base), (2, base), (9, [*base[:-1], "end"]), (5, half), (7, other), (8, []), (6, [])]
    frame = spark.createDataFrame([(i, " ".join(t), 1) for i, t in texts], "doc_id bigint, text string, toxic int")
    assert {x["doc_id"] for x in toxicity.drop_copies(frame.repartition(3)).collect()} == {2, 5, 6, 7}


def test_misspelled_abuse_counts(spark):
    # made-up labelled texts
    r = random.Random(5)
    plain = lambda n: [random_word(r) for _ in range(n)]
    abuse = ["grumblefrosk", "snarfolding", "blatherwick"]
    rows = [(i, " ".join(plain(30) + (r.choices(abuse, k=3) if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.learn(docs.drop("toxic"), docs.drop("text"))
    new = [(1, "grumblefr0sk snarfoldng blatherwik"), (2, "grumblefrosk snarfolding blatherwick"), (3, " ".join(plain(30))), (4, None)]
    scores = {x["doc_id"]: x["score"] for x in toxicity.score(spark.createDataFrame(new, "doc_id bigint, text string"), model).collect()}
    assert min(scores[1], scores[2]) > 0.7 and max(scores[3], scores[4]) < 0.3


def random_word(r: random.Random) -> str:
    return "".join(r.choices("aeioumnt", k=6))


def test_long_words_are_encoded_in_linear_time():
    encoder = bpe.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    word = "internationalisation" * 40_000
    start = time.process_time()
    (ids,) = encoder.encode([word])
    assert time.process_time() - start < 15
    names = encoder.names.take(np.frombuffer(ids, "<u4")).to_pylist()
    assert "".join(names).removesuffix("</w>") == word


def test_quoted_terms_count_apart():
    reader = toxicity.Reader(toxicity.Lexicon(["grumble$"]))
    assert reader.evidence(["you grumble", 'he wrote "you grumble" there', None, ""]).tolist() == [[1, 0, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0]]


def test_classifiers_on_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for scored, column, least in ((toxicity.score_toxicity(spark, folder), "toxic", 0.97), (quality_classifier.score_quality(spark, folder), "quality", 0.97)):
        judged = scored.where("held_out").join(labels, "doc_id")
        hits = f"count_if(predicted = 1 AND {column} = 1)"
        right, recall, precision = judged.selectExpr(
            f"avg(double(predicted = {column}))", f"{hits} / count_if({column} = 1)", f"{hits} / count_if(predicted = 1)"
        ).first()
        assert right >= least and recall >= 0.9 and precision >= 0.95


def test_classifiers_without_labels(spark, texts):
    docs = spark.createDataFrame(texts, DOCS)
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert {x["score"] for x in quality_classifier.classify(docs, none).collect()} == {0.5}
    assert max(x["score"] for x in toxicity.score(docs, toxicity.learn(docs, none)).collect()) < 0.5


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # made-up chat records
    call = lambda i, a: f'{{"tool_calls":[{{"id":"{i}","name":"add","arguments":{a}}}]}}'
    rows = [
        (1, 0, "user", 'say "hi"'), (1, 1, "assistant", call("b", '{"y": {"result_of": "a"}, "x": 1.0}')), (1, 2, "assistant", call("a", '{"x": "1"}')),
        (1, 3, "tool", '{"tool_call_id":"a","content":"2"}'), (1, 4, "tool", '{"tool_call_id":"z","content":"?"}'), (None, 0, "user", None),
    ]
    schema = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {(x["kind"], x["id"]): (x["level"], x["status"], x["error"], x["json"]) for x in tool_calls.link_tool_calls(frame, schema).collect() if x["conv_id"]}
    assert found["call", "a"] == (0, "linked", "$.x: not integer", '{"arguments":{"x":"1"},"id":"a","name":"add","result":"2"}')
    assert found["call", "b"][:2] == (1, "unanswered") and found["call", "b"][3].startswith('{"arguments":{"x":1,"y":{"result_of":"a"}}')
    assert found["result", "z"][1] == "orphan" and found["message", None][3] == '{"content":"say \\"hi\\"","role":"user"}'


def test_no_call_result_or_content_is_lost(spark):
    # made-up chat records
    call = lambda i, x: f'{{"id":{i},"name":"add","arguments":{{"x":{x}}}}}'
    asks = lambda *calls, more="": f'{{"tool_calls":[{",".join(calls)}]{more}}}'
    answer = lambda text: f'{{"tool_call_id":"a","content":"{text}"}}'
    big = 2**60 + 1
    rows = [
        (big, 0, "assistant", asks(call('"a"', 1), more=',"content":"one moment"')), (big, 1, "tool", answer("first")),
        (big, 2, "assistant", asks(call('"a"', 2), call("null", '{"result_of":"a"}'))), (big, 3, "tool", answer("second")), (big, 4, "tool", answer("third")),
        (big, 5, "assistant", asks(more=',"content":"done"')), (big, 6, "assistant", asks()),
        (None, 0, "assistant", asks(call('"a"', 3))), (None, 1, "tool", answer("lost")),
    ]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = sorted((x["conv_id"] or 0, x["turn"], x["kind"], x["id"] or "", x["status"], x["level"], x["json"]) for x in tool_calls.link_tool_calls(frame, {"add": {}}).collect())
    message = lambda text: f'{{"content":{text},"role":"assistant"}}'
    assert found == [
        (0, 0, "call", "a", "unanswered", 0, '{"arguments":{"x":3},"id":"a","name":"add"}'),
        (0, 1, "result", "a", "orphan", 0, '{"id":"a","result":"lost"}'),
        (big, 0, "call", "a", "linked", 0, '{"arguments":{"x":1},"id":"a","name":"add","result":"first"}'),
        (big, 0, "message", "", None, 0, message('"one moment"')),
        (big, 2, "call", "", "unanswered", 1, '{"arguments":{"x":{"result_of":"a"}},"id":null,"name":"add"}'),
        (big, 2, "call", "a", "linked", 0, '{"arguments":{"x":2},"id":"a","name":"add","result":"second"}'),
        (big, 4, "result", "a", "orphan", 0, '{"id":"a","result":"third"}'),
        (big, 5, "message", "", None, 0, message('"done"')), (big, 6, "message", "", None, 0, message("null")),
    ]


def test_js_distance_bounds(spark):
    from pyspark.sql import functions as F

    row = spark.range(1).select(*[quality_rules.js_distance(F.array(*map(F.lit, a)), F.array(*map(F.lit, b))) for a, b in (([1.0, 0.0], [1.0, 0.0]), ([1.0, 0.0], [0.0, 1.0]))]).first()
    assert tuple(row) == (0.0, 1.0)


def test_hashes_of_words_at_slice_borders(monkeypatch):
    from cinelake.llm import words as w

    column = pa.array(["aa bb", "ccAA", None, "", "  ddé  aa ", "b" * 100])
    whole = w.hash_words(column)
    monkeypatch.setattr(w, "CHUNK_BYTES", 3)
    cut = w.hash_words(column)
    assert whole[0].tolist() == cut[0].tolist() and whole[1].tolist() == [0, 2, 3, 3, 3, 5, 6]
    assert whole[0][0] == whole[0][4] != whole[0][2]
