"""Numbers of tokens under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds all pieces of the vocabulary in a word; a Viterbi pass keeps the best score and its
number of pieces for each position.  Spaces start a piece or are pieces, so words can be counted one by one, and each
distinct word is counted once per process.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charterbase.llm.common import prepare

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


def vocabulary(model: bytes) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model, without control, unknown and byte pieces."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [(pieces.id_to_piece(i), pieces.get_score(i)) for i in range(pieces.vocab_size())
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i) or pieces.is_unused(i))]


class PieceCounts(dict):
    """Numbers of tokens of words; characters that no piece covers count one token for each of their bytes.

    Of two ways with equal scores the one whose last piece is longest wins, at every position.  Scores must be whole
    numbers for that rule to hold exactly wherever a word stands.
    """

    LIMIT = 2_000_000

    def __init__(self, pieces: list[tuple[str, float]]):
        import ahocorasick

        super().__init__({"": 0})
        self.found = ahocorasick.Automaton()
        for piece, score in pieces:
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.joined = {piece[i:i + 2] for piece, _ in pieces for i in range(len(piece) - 1)}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece, _ in pieces):
            raise ValueError("a piece goes on after a space or holds a line break, so words can't be counted alone")

    def __missing__(self, word: str) -> int:
        if len(word) > 1 and word[-2:] not in self.joined:  # no piece spans the last two characters
            count = self[word[:-1]] + self[word[-1]] if len(word) < 100 else self.viterbi(word)
        else:
            count = self.viterbi(word)
        self[word] = count
        return count

    def viterbi(self, word: str) -> int:
        """Tokens on the best way through ``word``."""
        score, count = [0.0] + [None] * len(word), [0] * (len(word) + 1)
        done = 0

        def close(end: int) -> None:
            # a character without a piece of its own may be unknown
            for i in range(done, end):
                if word[i] not in self.single:
                    other = score[i] + self.unknown
                    if score[i + 1] is None or other > score[i + 1]:
                        score[i + 1], count[i + 1] = other, count[i] + len(word[i].encode("utf-8", "surrogatepass"))

        for last, (length, value) in self.found.iter(word):  # by end, the longest piece first
            if last > done:
                close(last)
                done = last
            start = last + 1 - length
            total = score[start] + value
            if score[last + 1] is None or total > score[last + 1]:
                score[last + 1], count[last + 1] = total, count[start] + 1
        close(len(word))
        return count[-1]

    def of(self, text: str | None) -> int:
        """Tokens of a text, to which a leading space is added; 0 for a null or empty one."""
        if not text:
            return 0
        if len(self) > self.LIMIT:
            self.clear()
            self[""] = 0
        if "  " in text or text[0] == " " or text[-1] == " " or " \n" in text or SPACE in text:
            words = WORDS.findall(SPACE + text.replace(" ", SPACE))
        else:
            words = (SPACE + text.replace(" ", " " + SPACE).replace("\n", " \n ")).split(" ")
        return sum(map(self.__getitem__, words))


def counted(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``docs`` under the vocabulary of a SentencePiece model file.

    docs: ``doc_id, text`` and any other columns, which are ignored.  Null and empty texts have no tokens; repeated
    rows are counted as often as they occur; an empty table gives no rows.
    """
    prepare(docs.sparkSession)
    pieces = docs.sparkSession.sparkContext.broadcast(vocabulary(model))  # one vocabulary, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(pieces.value)
        for batch in batches:
            found = [counts.of(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())],
                                             names=["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, n_tokens long")
