"""Convert texts to hashed tokens, both literal and with placeholders for numbers, names and units."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np

from railhouse.llm.arrays import lengths_to_offsets, row_sums
from railhouse.llm.texts import Spans, hash_spans

# A placeholder's symbol is its type. Any other token's symbol is its hash.
_WORD, _NUMBER, _NAME, _UNIT = range(4)

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice
"""
# Units of length, mass, volume, time, speed, money and proportion.
_UNITS = """
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeter
    centimeters inch inches foot feet ft yard yards mile miles
    mg kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    $ € £ ¥ dollar dollars cent cents euro euros yen rupee rupees
    % percent ° degree degrees
"""
# Pronouns that change along with a name.
_PRONOUNS = "he she him her his hers"
# Common English sentence starters, which are not treated as names even when capitalized.
_SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute did do does each every find
    for from given how i if in is it let no of on or so solve suppose that the then there these
    they this to we what when where which while who why with you
"""

# Character classes for UTF-16 code units. Adjacent units of class _LETTER or above form one token.
_GAP, _SIGN, _LETTER, _CAPITAL, _DIGIT = range(5)


class Tokens(NamedTuple):
    """Tokens for a batch of texts. ``slots`` holds a hash of each placeholder's value, else 0."""

    symbols: np.ndarray
    slots: np.ndarray
    offsets: np.ndarray


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    is_ideograph = category == "Lo" and unicodedata.east_asian_width(character) == "W"
    if is_ideograph or category == "Sc" or character in "%°":
        return _SIGN
    if category == "Nd":
        return _DIGIT
    if category in ("Lu", "Lt"):
        return _CAPITAL
    return _LETTER if category[0] in "LMN" else _GAP


class Canonicaliser:
    """Splits texts into tokens, ignoring case, punctuation and whitespace.

    A token is an alphanumeric run, a number including internal periods and commas, a currency or
    percent sign, or a single ideograph. Token types are context-independent, so a passage produces
    the same template wherever it appears:

    - number: starts with a digit or is a number word
    - unit: appears in ``_UNITS``
    - name: is a pronoun, or a title-case word that is not a common sentence starter
    """

    def __init__(self) -> None:
        characters = list(map(chr, range(2**16)))
        self._classes = np.array(list(map(_classify_character, characters)), np.uint8)
        self._folded = np.array(
            [ord(character.lower()[0]) for character in characters], "<u2"
        )
        lexicon = {
            _NUMBER: _NUMBER_WORDS,
            _UNIT: _UNITS,
            _NAME: _PRONOUNS,
            _WORD: _SENTENCE_STARTERS,
        }
        hashes, spans, _ = self._split(list(lexicon.values()))
        order = np.argsort(hashes)
        self._listed = hashes[order]
        self._listed_types = np.repeat(list(lexicon), np.diff(spans.offsets))[order]
        # Prefilter on the low 16 hash bits so that most tokens skip the lexicon lookup.
        self._may_be_listed = np.isin(np.arange(2**16), hashes.astype(np.uint16))

    def _split(self, texts: list[str]) -> tuple[np.ndarray, Spans, np.ndarray]:
        """Tokenize the texts and return token hashes, token spans and character classes."""
        encoded = [f"{text}\n".encode("utf-16-le") for text in texts]
        code_units = np.frombuffer(b"".join(encoded), "<u2")
        classes = self._classes.take(code_units)
        in_word = classes >= _LETTER
        is_sign = classes == _SIGN
        between_digits = (
            np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
        )
        in_word[between_digits] |= np.isin(code_units[between_digits], list(b".,"))

        starts = np.flatnonzero(in_word & ~np.roll(in_word, 1) | is_sign)
        ends = np.flatnonzero(in_word & ~np.roll(in_word, -1) | is_sign) + 1
        offsets = np.searchsorted(
            starts, lengths_to_offsets(list(map(len, encoded))) // 2
        )
        spans = Spans(starts, ends, offsets)
        return hash_spans(self._folded.take(code_units), spans), spans, classes

    def _types(
        self, hashes: np.ndarray, spans: Spans, classes: np.ndarray
    ) -> np.ndarray:
        first_class = classes[spans.starts]
        second_class = classes[spans.starts + 1]
        types = np.zeros(len(hashes), np.uint8)
        types[(first_class == _CAPITAL) & (second_class != _CAPITAL)] = _NAME
        types[first_class == _DIGIT] = _NUMBER
        candidates = np.flatnonzero(self._may_be_listed[hashes.astype(np.uint16)])
        entries = np.searchsorted(self._listed, hashes[candidates]) % len(self._listed)
        in_lexicon = self._listed[entries] == hashes[candidates]
        types[candidates[in_lexicon]] = self._listed_types[entries[in_lexicon]]
        return types

    def readings(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Return the literal tokens and the template tokens for the texts.

        In a template, placeholders of the same type at most one character apart are merged, so
        ``Mary Ann`` matches ``Tom`` and ``twenty-five`` matches ``7``.
        """
        hashes, spans, classes = self._split(texts)
        types = self._types(hashes, spans, classes)
        is_boundary = np.ones(len(hashes) + 1, bool)
        is_separated = spans.starts[1:] - spans.ends[:-1] > 1
        is_boundary[1:-1] = (
            (types[1:] == _WORD) | (types[1:] != types[:-1]) | is_separated
        )
        is_boundary[spans.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        merged = row_sums(hashes, bounds)
        types = types[bounds[:-1]]
        is_word = types == _WORD
        offsets = np.searchsorted(bounds, spans.offsets)
        template = Tokens(np.where(is_word, merged, types), merged * ~is_word, offsets)
        return Tokens(hashes, np.zeros_like(hashes), spans.offsets), template
