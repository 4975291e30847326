"""Packed windows hold every token once, in related company."""

import os
from collections import defaultdict

import numpy as np
import pytest

from charterbase.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_round_trip_of_all_ids(spark, tokenizer):
    from tokenizers import Tokenizer

    # made-up texts: long, short, odd characters, empty, null and repeated
    texts = ["The quick, brown fox. " * 700, "Gêner l’İstanbul ΣΑΣ e\u0301t!. ,. <|endoftext|> <|EndOfText|>", "", None,
             "Übergrößen, ÉTÉ. ñandú ªº µ× ÿ.Ÿ ß", "a\tb\u00a0c\x1cd\r\n\ne", "x" * 9000, "same words here", "same words here"]
    texts += [f"river bank water number {i} flows, " * (i % 40) for i in range(300)]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "nobody", 0)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, length int"), tokenizer, 1).collect()

    encoder = Tokenizer.from_str(tokenizer)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert len(by_doc) == len(rows)
    for doc_id, text, _ in rows:
        wanted = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        parts = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert [p.start for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == wanted
        assert {p.doc_tokens for p in parts} == {len(wanted)}
    lengths = []
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0] + [p.length for p in parts])[:-1].tolist()
        lengths.append(sum(p.length for p in parts))
    assert max(lengths) == packing.WINDOW and sum(n < packing.WINDOW for n in lengths) <= 1


def test_neighbours_share_the_seeds_words():
    rng = np.random.default_rng(1)
    topics = [rng.integers(100 * t, 100 * t + 60, (20, 50)) for t in range(8)]
    ids = [row.astype("<u2") for k in range(20) for row in (t[k] for t in topics)]
    rarity = np.ones(1000)
    windows = list(packing.pack_shard(ids, 500, rarity, 50.0))
    alike = [len({unit % 8 for unit, _, _ in w}) for w in windows]
    assert np.mean(alike) < 1.5 and sum(b - a for w in windows for _, a, b in w) == 160 * 50


def test_sketches_sort_units_by_wording():
    # 8 topics in turn; all units share the same few common tokens
    rng = np.random.default_rng(3)
    ids = [np.r_[:10, 100 * (i % 8 + 1) + rng.integers(0, 60, 50)].astype("<u2") for i in range(800)]
    frequency = np.bincount(np.concatenate([np.unique(x) for x in ids]), minlength=1000)
    found = packing.sketches(ids, packing.token_ranks(frequency, len(ids)))
    assert len(set(found)) > 400
    order = sorted(range(800), key=lambda i: (found[i], i))
    assert np.mean([a % 8 == b % 8 for a, b in zip(order, order[1:])]) > 0.8


def test_windows_of_many_short_units_stay_related():
    # 300 units of two topics in turn; each has one word of its topic and 20 rarer ones of its own
    ids = [np.r_[i % 2, 10 + 20 * i + np.arange(20)].astype("<u2") for i in range(300)]
    rarity = np.r_[np.ones(10), np.full(6000, 5.0)]
    windows = list(packing.pack_shard(ids, 21 * 150, rarity, 21.0))
    assert [{unit % 2 for unit, _, _ in w} for w in windows] == [{0}, {1}]


def test_empty_table(spark, tokenizer):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer, 1).count() == 0


def test_signs_after_a_word_are_encoded_once(tokenizer):
    words = packing.WordIds(tokenizer)
    text = "river%%% bank%%% (über)!? it's'. x_y__ 5%% a5%%"  # made up
    found = np.frombuffer(words.encode(text), words.dtype).tolist()
    assert found == words.tokenizer.encode(text, add_special_tokens=False).ids
    assert {"river", "bank", "%%%"} <= words.keys()
