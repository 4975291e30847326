"""Passages that occur twice are removed once, and nothing else."""

import random

from charterbase.llm import repeats


def sentence(rng, n):
    """Made-up words."""
    return " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(n)).capitalize() + rng.choice((". ", "! ", ".\n"))


def test_planted_passages(spark):
    rng = random.Random(4)
    passages = [[sentence(rng, k) for k in lengths] for lengths in ((9, 9, 9, 9, 9, 9), (60,), (2, 25, 3, 24), (30, 30))]
    docs, passages_of = [], {}
    for i in range(60):
        parts = [sentence(rng, rng.randint(2, 30)) for _ in range(8)]
        if i % 3 == 0:
            passages_of[i] = i // 3 % len(passages)
            parts.insert(rng.randint(0, 8), "".join(passages[passages_of[i]]))
        docs.append((i, "".join(parts), 1))
    docs += [(60, docs[1][1], 1), (61, None, 1), (62, "", 1), (63, "Short one. Short one.", 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, removed int")
    found = {r.row.doc_id: r for r in repeats.without_repeats(table.coalesce(1)).collect()}
    assert len(found) == len(docs)
    seen = set()
    for i, text, _ in docs:
        if i == 60:
            assert found[i].text == ""
        elif i in passages_of and passages_of[i] in seen:
            passage = "".join(passages[passages_of[i]])
            before, after = text.split(passage)
            assert found[i].removed and found[i].text.startswith(before) and found[i].text.endswith(after)
            left = len(found[i].text.split()) - len((before + after).split())
            assert left <= 1.5 * repeats.LONG, i
        else:
            assert found[i].text == text and found[i].removed == 0, i
            seen.add(passages_of.get(i))


def test_sentences_match_the_words_of_the_text():
    for text in ("", "a", "One. Two!?\n\n three", " . . ", "x " * 500, " a\x1c.b\r\n", "a b c d e f g h\ni j. k. l m n o p q r s."):
        words, first = repeats.sentences(text)
        assert len(words) == len(text.encode().split()) == first[-1] and first[0] == 0
    assert repeats.sentences("a b c d e f g h\ni j. k. l m n o p q r s.")[1].tolist() == [0, 8, 19]


def test_long_passages_share_a_run_in_any_context():
    rng = random.Random(5)

    def hashes(text):
        return set(repeats.runs(*repeats.sentences(text))[1].tolist())

    for _ in range(3000):
        passage = sentence(rng, 51).strip(" .!\n")  # no sentence ends in it
        texts = [sentence(rng, rng.randint(1, 30)) + sentence(rng, rng.randint(1, 30)).strip(" .!\n") + f" {passage} "
                 + sentence(rng, rng.randint(1, 30)) for _ in range(2)]
        assert hashes(texts[0]) & hashes(texts[1]), passage


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
