"""Shingles, token ids, spans and models against plain versions. All texts are made up for the tests."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from blotter.llm import pii, quality, secrets, spans, texts, tokens, toxicity
from blotter.llm.crf import Crf

ODD = ["", None, " ", "a", "a b", "  A  B c d", "a b c d e", "A b\tc\x0bd e f\n", "x y z w v x y z w v x", "\x85 q", "é" * 3000, "one " * 5000]


def word_sets(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def test_shingles_match_plain_sets():
    hashes, at = texts.text_shingles(pa.array(ODD))
    name = {}
    for text, a, b in zip(ODD, at, at[1:]):
        found = texts.distinct(hashes[a:b])
        assert len(found) == len(word_sets(text))
        for s in word_sets(text):
            own, _ = texts.text_shingles(pa.array([" ".join(s)]), len(s) if len(s) == 5 else 5)
            assert own[0] in found
            assert name.setdefault(own[0], s) == s


def test_tokens_match_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE)
    library = tiktoken.Encoding("own", pat_str=tokens.PATTERN, mergeable_ranks=tokens.read_ranks(path), special_tokens={})
    rows = ODD + ["it's 2021, isn't it?  \n\n yes", "<|endoftext|>", "ab" * 400, "aaaa" * 2000, "\U0001F600 ²½ ñandú", "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, ids string")
    found = tokens.decode(tokens.encode(docs, path), path).orderBy("doc_id").collect()
    assert [r["ids"] for r in found] == [library.encode_ordinary(t or "") for t in rows]
    assert [bytes(r["bytes"]).decode() for r in found] == [t or "" for t in rows]
    assert tokens.encode(docs.limit(0), path).count() == 0


def plain_secrets(text):
    found = [("assign", *m.span()) for m in secrets.ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in secrets.ACCESS.finditer(text) if len(m[0]) >= 16]
    return sorted(found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def plain_personal(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and pii.passes_luhn(digits(m))]
    return sorted(found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15])


def test_patterns_match_plain_scans_on_random_texts():
    rng, words = random.Random(5), secrets._automaton()
    for _ in range(4000):
        text = "".join(rng.choice(["@", ".", "a1", " ", "29", "+", "-", "(", "é", "4111 1111 1111 1111", "+1 415 555 0100"]) for _ in range(rng.randint(1, 20)))
        assert sorted(pii.pattern_spans(text)) == plain_personal(text), text
        text = "".join(rng.choice(["token", "PassWord", "api_key", "K", "İ", "=", ": ", '"', "abcdef12", "AKIA", "ABCD1234", " "]) for _ in range(rng.randint(1, 20)))
        assert sorted(s for s in secrets.text_secrets(text, words) if s[0] in secrets.PATTERN_KINDS) == plain_secrets(text), text


def test_checksummed_tokens_need_the_right_checksum():
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"  # made up for the test
    good = "ghp_" + body + secrets.checksum(body)
    words = secrets._automaton()
    assert ("github", 4, 44) in secrets.text_secrets("see " + good, words)
    assert not [s for s in secrets.text_secrets("see " + good[:-1] + ("0" if good[-1] != "0" else "1"), words) if s[0] == "github"]


def test_spans_are_ordered_masked_and_keep_rows(spark):
    # Made-up address and number.
    docs = spark.createDataFrame([(1, "é mail jo@example.org or 415-555-0134."), (2, None), (2, ""), (3, "nothing here")], "doc_id long, text string")
    found = pii.find_personal_data(docs)
    rows = {(r["doc_id"], r["text"]): r for r in found.select("*", spans.joined(found["personal"]).alias("s"), spans.masked(found["text"], found["personal"]).alias("m")).collect()}
    assert rows[1, docs.first()["text"]]["s"] == "email:7:21,phone_like:25:37"
    assert rows[1, docs.first()["text"]]["m"] == "é mail [email] or [phone_like]."
    assert len(rows) == 4 and rows[3, "nothing here"]["m"] == "nothing here" and rows[2, None]["s"] == ""


def test_field_marginals_and_best_path_match_enumeration():
    rng = np.random.default_rng(1)
    field, x, at = Crf(rng.normal(size=(3, 2)), rng.normal(size=(2, 2))), rng.normal(size=(7, 3)), np.array([0, 4, 4, 5, 7])
    share, best = field.marginals(x, at), field.best(x, at)
    for a, b in zip(at, at[1:]):
        paths = [[(n >> k) & 1 for k in range(b - a)] for n in range(2 ** (b - a))]
        score = np.array([sum((x[a + k] @ field.weights)[s] for k, s in enumerate(p)) + sum(field.moves[s, t] for s, t in zip(p, p[1:])) for p in paths])
        weight = np.exp(score) / np.exp(score).sum()
        for k in range(b - a):
            assert share[a + k, 1] == pytest.approx(sum(w for w, p in zip(weight, paths) if p[k]))
        assert list(best[a:b]) == paths[int(score.argmax())]


def test_network_gradient_matches_differences():
    rng = np.random.default_rng(2)
    net = toxicity.ToxicityNetwork(np.zeros(0, np.uint64))
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    x, size = rng.normal(size=(5, toxicity.INPUT)), np.array([3, toxicity.WINDOW])
    index = rng.integers(0, 5, (2, toxicity.WINDOW))
    keep = []
    net.forward(x, index, size, keep)
    grads, dx = net.backward(x, index, keep, np.ones(2))
    for name, place in (("in", (1, 2, 5)), ("state", (0, 3, 20)), ("look", (4,)), ("out", (7,)), ("bias", (1, 30))):
        base = net.p[name][place]
        values = []
        for step in (1e-3, -1e-3):
            net.p[name][place] = base + step
            values.append(net.forward(x, index, size).sum())
        net.p[name][place] = base
        assert grads[name][place] == pytest.approx((values[0] - values[1]) / 2e-3, rel=0.02, abs=1e-4)


def test_network_reads_every_byte_of_a_word():
    net = toxicity.ToxicityNetwork(np.zeros(0, np.uint64))
    for text in ("这是没有空格的一行文字", "a-long/chain,of_words", "x" * 30):
        data = text.encode()
        starts, ends, at = toxicity.piece_spans(*texts.flat(pa.array(["", text, " ", f"b {text}"])))
        assert list(at) == [0, 0, at[2], at[2], len(starts)] and (ends - starts).sum() == 2 * len(data) + 1 and (ends - starts).max() <= toxicity.CHARS
        assert len(set(net.logits(pa.array([text + "a", text + "b", text + "c"])))) == 3


def made_up_examples(n, seed=0):
    """Plain sentences; bad ones hold an invented rude word, or are tables and shouting for quality."""
    rng = random.Random(seed)
    plain = [lambda: " ".join(rng.choice("the rain fell on green hills while people walked home and talked".split()) for _ in range(12)) for _ in range(1)][0]
    out = []
    for i in range(n):
        lines = [plain() for _ in range(rng.randint(1, 9))]
        out.append((lines, i % 2))
    return out, rng


def test_models_tell_held_out_texts_apart():
    examples, rng = made_up_examples(300)
    rude = [("\n".join([*lines, "you " + rng.choice(["grobnik", "grobnak", "grobling"]) + " go away"] if y else lines), y) for lines, y in examples]
    net = toxicity.train_toxicity(rude[:200], steps=120)
    assert np.mean((net.score(pa.array([t for t, _ in rude[200:]])) >= 0.5) == [y for _, y in rude[200:]]) > 0.9
    assert list(net.score(pa.array(["", None, " "], pa.string()))) == [0, 0, 0]
    joined = [t.replace("you ", "people/walked-home,you,").replace(" go away", ";go,away") for t, y in rude[200:] if y]
    assert np.mean(net.score(pa.array(joined)) >= 0.5) > 0.9
    messy = [("\n".join(lines if y else [" | ".join(x.upper().split()) for x in lines]), y) for lines, y in examples]
    model = quality.train_quality(messy[:200])
    assert np.mean((model.score(pa.array([t for t, _ in messy[200:]])) >= 0.5) == [y for _, y in messy[200:]]) > 0.95
    assert np.isfinite(model.score(pa.array(["", None, "\n\n", "x"], pa.string()))).all()
    assert quality.train_quality([]).score(pa.array(["any"]))[0] == 0.5
