"""Text normalization that reverses obfuscations used to evade word lists."""

import re
import sys
import unicodedata

import numpy as np

# Maps Cyrillic, Greek and phonetic letters to the Latin letters they resemble.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјԁԛԝ", "abekmhopctyxsijdqw")),
    **dict(zip("αβεηικνορτυχω", "abenikvoptuxw")),
    **dict(zip("ΗΜΝΥΖ", "hmnyz")),
    **dict(zip("ɑɡı", "agi")),
}
# Maps leetspeak digits and symbols to the letters they represent.
LEET_SUBSTITUTIONS = dict(zip("01345789@$!", "oieastbgasi"))

_LETTER = r"[^\W\d_]"
_LEET_TO_LETTERS = str.maketrans(LEET_SUBSTITUTIONS)
_SYMBOLS_TO_SPACES = str.maketrans("@$!", "   ")
_LEET_PATTERN = re.compile(r"[0-9@$!]+")
_IS_LETTER = re.compile(_LETTER).match
_SPACES = re.compile("  +")
_DROPPED, _UNSEEN = 0, sys.maxunicode + 1


class TextNormalizer:
    """Normalizes text to lowercase words separated by single spaces, with one leading and one trailing space.

    Maps homoglyphs to Latin and styled letters to plain ones, and removes invisible characters. Accents are
    preserved because they distinguish words in many languages. Leetspeak digits are decoded next to a letter
    and symbols before one, so "1d!ot" becomes "idiot" while "2024" and "stop!" are not decoded.
    """

    def __init__(self):
        # Code point lookup table, populated lazily.
        self._table = np.full(sys.maxunicode + 1, _UNSEEN, np.uint32)

    def __call__(self, text: str) -> str:
        code_points = np.frombuffer(
            f" {unicodedata.normalize('NFKC', text)} ".encode("utf-32-le"), np.uint32
        )
        mapped = self._table.take(code_points)
        if mapped.max() == _UNSEEN:
            for code_point in np.unique(code_points[mapped == _UNSEEN]).tolist():
                self._table[code_point] = _normalize_character(chr(code_point))
            mapped = self._table.take(code_points)
        normalized = mapped.tobytes().decode("utf-32-le").replace(chr(_DROPPED), "")
        return _SPACES.sub(" ", _LEET_PATTERN.sub(_decode_leetspeak, normalized))


def _normalize_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf":
        return _DROPPED
    if category[0] not in "LMN" and character not in LEET_SUBSTITUTIONS:
        return ord(" ")
    lowercase = character.lower()[0]
    return ord(HOMOGLYPHS.get(character) or HOMOGLYPHS.get(lowercase, lowercase))


def _decode_leetspeak(match: re.Match) -> str:
    run, text = match.group(), match.string
    if _IS_LETTER(text, match.end()):
        return run.translate(_LEET_TO_LETTERS)
    run = run.translate(_SYMBOLS_TO_SPACES)
    return (
        run.translate(_LEET_TO_LETTERS) if _IS_LETTER(text, match.start() - 1) else run
    )
