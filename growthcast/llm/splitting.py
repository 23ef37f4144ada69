"""Pre-tokenize text for byte-level BPE, using the same boundaries as tiktoken.

What `\\p{L}` and `\\p{N}` match depends on the regex engine's Unicode version. tiktoken uses 16.0,
while `regex` uses a later one and would merge a newer letter into the adjacent word, changing the
token ids. To stay compatible, newer letters and numbers are treated as unassigned code points.
"""

import re
from collections.abc import Callable

import regex

# Code points of the letters and numbers assigned after Unicode 16.0.
_NEWER_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
_NONCHARACTER = chr(0xFFFF)


def _compile_character_class(hex_ranges: str) -> re.Pattern:
    ranges = (
        "-".join(chr(int(bound, 16)) for bound in span.split("-"))
        for span in hex_ranges.split()
    )
    return re.compile(f"[{''.join(ranges)}]")


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that finds all matches of `pattern`, which must have no capturing groups."""
    compiled = regex.compile(pattern)
    newer_chars = _compile_character_class(_NEWER_LETTERS + _NEWER_NUMBERS)

    def split(text: str) -> list[str]:
        if text.isascii() or not newer_chars.search(text):
            return compiled.findall(text)
        matches = compiled.finditer(newer_chars.sub(_NONCHARACTER, text))
        return [text[match.start() : match.end()] for match in matches]

    return split
