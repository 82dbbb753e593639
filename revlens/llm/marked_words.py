"""Splitting text where SentencePiece puts its white space marks."""

from __future__ import annotations

import re

from typing import Any

from sentencepiece import SentencePieceProcessor

MARK = "▁"
_MARKED = re.compile(" +[^ ]*")


def marked_words(text: str) -> list[str]:
    """Every word of ``text`` with the spaces before it, less one.

    The library puts a mark before the text and one for each space. Pieces that
    hold a mark only at their start can't reach across the end of a word, so
    each word can be segmented alone. An empty text has no words; a space at the
    end makes an empty last word.
    """
    if not text:
        return []
    text = text.replace(MARK, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [m[1:] for m in _MARKED.findall(" " + text)]
    return text.split(" ")


def plain_pieces(processor: SentencePieceProcessor) -> dict[str, int]:
    """The ids of a vocabulary's ordinary pieces, which text can be merged into.

    Raises ValueError for a vocabulary with a mark inside a piece or with
    unused pieces, for which words can't be segmented one by one.
    """
    pieces = {}
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        if processor.is_unused(i) or MARK in piece.lstrip(MARK):
            raise ValueError(f"words can't be segmented alone with piece {piece!r}")
        if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i)):
            pieces[piece] = i
    return pieces


class WordTable(dict):
    """What is known of the words met lately; looked up like a dict, with bounded memory.

    A word that isn't in the table is looked for among the earlier words, then
    worked out by ``find``. When the table is full, it becomes the earlier words
    and a new one begins, so words in use stay. Long words are not kept.
    """

    size = 400_000
    longest = 64

    def __init__(self) -> None:
        super().__init__()
        self.earlier: dict[str, Any] = {}

    def find(self, word: str) -> Any:
        raise NotImplementedError

    def __missing__(self, word: str) -> Any:
        value = self.earlier.get(word)
        if value is None:
            value = self.find(word)
        if len(word) <= self.longest:
            self.keep(word, value)
        return value

    def keep(self, word: str, value: Any) -> None:
        if len(self) >= self.size:
            self.earlier = dict(self)
            self.clear()
        self[word] = value
