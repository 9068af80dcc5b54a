"""Transducers that reverse common obfuscations of addresses and numbers in English, German, French and Spanish."""

import html
import re
import unicodedata
from urllib.parse import unquote

from pulselake.llm.transducers import (
    TransducerCascade,
    CharacterTransducer,
    Rule,
    RuleTransducer,
)

# For each ASCII character, the homoglyphs that Unicode normalisation and case folding do not map to it.
_CONFUSABLES = {
    "a": "аАαΑɑ",
    "b": "ВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "КκΚ",
    "m": "МΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "ТΤ",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
    ".": "。｡",
    "-": "‐‑‒–−",
}
_CONFUSABLE_TO_ASCII = {
    homoglyph: ascii_char
    for ascii_char, homoglyphs in _CONFUSABLES.items()
    for homoglyph in homoglyphs
}

# The words for 0 to 9 in each language, with accents stripped.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier funf sechs sieben acht neun",
    "zero un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}
_REPEATS = {"double": 2, "triple": 3}
_AT = "(?:at|arroba|arobase)"
_DOT = "(?:dot|punkt|point|punto)"
# Email providers. A bare 'at' before one of these names is rarely ordinary prose.
_MAIL_HOSTS = "(?:aol|gmail|gmx|hotmail|icloud|outlook|protonmail|yahoo)"
_COMMON_TOP_LEVEL_DOMAINS = "(?:com|de|edu|es|fr|gov|info|net|org)"


def plain_character(character: str) -> str:
    """Normalise a character to lowercase ASCII where possible, removing invisible characters and accents."""
    if character in _CONFUSABLE_TO_ASCII:
        return _CONFUSABLE_TO_ASCII[character]
    if (digit := unicodedata.digit(character, None)) is not None:
        return str(digit)
    decomposed = unicodedata.normalize("NFKD", character)
    base_chars = (
        char
        for char in decomposed
        if unicodedata.category(char) not in ("Mn", "Me", "Cf")
    )
    folded = "".join(
        _CONFUSABLE_TO_ASCII.get(char, char) for char in base_chars
    ).casefold()
    return folded if folded.isascii() else character


def _bracketed_pattern(inner_pattern: str) -> str:
    return rf" {{0,3}}[(\[{{<*'] ?(?:{inner_pattern}) ?[)\]}}>*'] {{0,3}}"


def _parse_spelled_digits(words: str) -> str:
    *repeat_words, digit_name = re.findall("[a-z]+", words)
    return _DIGITS[digit_name] * (_REPEATS[repeat_words[0]] if repeat_words else 1)


_SPELLED_DIGIT_PATTERN = (
    rf"(?:(?:{'|'.join(_REPEATS)})[ -])?(?:{'|'.join(_DIGITS)})(?![a-z])"
)
_MARKED_DOT = _bracketed_pattern(rf"{_DOT}|\.") + f"|_{_DOT}_|-{_DOT}-"
# 'Point' and a spaced full stop are common in prose, so match them only before a digit or a top-level domain.
_ANY_DOT = rf"{_MARKED_DOT}|\s{{1,3}}dot\s{{1,3}}| (?:{_DOT}|\.) (?=[0-9]|{_COMMON_TOP_LEVEL_DOMAINS}\b)"
_DIGIT_SEPARATOR = rf"(?:{_MARKED_DOT}| {_DOT} |[ ().,-]{{0,2}})"
_HOST = r"(?!www\b)(?:[a-z0-9-]{1,63}+\.){0,4}"

# Decode HTML character references and percent-encoded '@', '+' and '.'.
ESCAPES = RuleTransducer(
    [
        Rule(
            "&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus|nbsp);",
            html.unescape,
        ),
        Rule("%(?:40|2[bBeE])", unquote),
    ]
)
HOMOGLYPHS = CharacterTransducer(plain_character)
# Treat O, I and l as digits only within a number: in a group containing a real digit, or in a group of four.
LETTERS_AS_DIGITS = RuleTransducer(
    [Rule("o", "0"), Rule("[il]", "1")],
    within="[0-9](?<![0-9a-z]{2})[0-9oil]*+(?![a-z])(?:[ ().-]{1,2}(?:[oil]*+[0-9][0-9oil]*+|[oil]{4})(?![a-z]))*+",
)
# A single spelled-out digit next to a number is treated as prose. Require a second one, or digits on both sides.
SPELLED_DIGITS = RuleTransducer(
    [
        Rule(
            rf"(?<![a-z]){_SPELLED_DIGIT_PATTERN}(?:(?:,? |-)(?={_SPELLED_DIGIT_PATTERN}))?",
            _parse_spelled_digits,
        ),
        Rule("plus ", "+"),
    ],
    within=rf"(?<![a-z])(?:(?:plus )?{_SPELLED_DIGIT_PATTERN}(?:(?:{_DIGIT_SEPARATOR}[0-9]){{0,18}}{_DIGIT_SEPARATOR}{_SPELLED_DIGIT_PATTERN})++"
    rf"|[0-9](?:{_DIGIT_SEPARATOR}{_SPELLED_DIGIT_PATTERN})++(?={_DIGIT_SEPARATOR}[0-9]))",
)
# A bare 'at' is also treated as prose, unless followed by an email provider or a domain with an obfuscated dot.
OBFUSCATED_SYMBOLS = RuleTransducer(
    [
        Rule(_bracketed_pattern(f"{_AT}|@") + f"|_{_AT}_| @ ", "@"),
        Rule(
            rf"(?:-|\s{{1,3}}){_AT}(?:-|\s{{1,3}})(?={_MAIL_HOSTS}\.|{_HOST}[a-z0-9-]{{1,63}}(?:{_ANY_DOT}))",
            "@",
        ),
        Rule(_ANY_DOT, "."),
        Rule(r"plus (?<![a-z]plus )(?=[0-9]{1,3}[ -][0-9(])", "+"),
    ]
)
# Before an unobfuscated domain, allow a space after '@', and a bare 'at' after a local part like 'ann.lee' or 'ann77'.
LOOSE_OBFUSCATED_SYMBOLS = RuleTransducer(
    [Rule(" at |@ ", "@")],
    within=rf"[._@0-9](?:(?<=[a-z][^@])[a-z0-9]{{0,64}}+ at |(?<=@) ){_HOST}{_COMMON_TOP_LEVEL_DOMAINS}\b(?!/)",
)


def deobfuscate(text: str) -> TransducerCascade:
    """Lowercase the text and normalise its characters, digits and symbols, keeping a mapping to source offsets."""
    return TransducerCascade(
        text,
        (
            ESCAPES,
            HOMOGLYPHS,
            LETTERS_AS_DIGITS,
            SPELLED_DIGITS,
            OBFUSCATED_SYMBOLS,
            LOOSE_OBFUSCATED_SYMBOLS,
        ),
    )
