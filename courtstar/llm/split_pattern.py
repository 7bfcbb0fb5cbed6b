"""Pre-tokenisation regex for byte-level BPE. Merges never cross the boundaries it defines.

Letter and digit classes depend on the regex engine's Unicode version, and classifying a character
differently changes the token ids. The classes are therefore read from the ``tokenizers`` package's
Unicode tables, so that ids match those of the public tokenizers.
"""

from __future__ import annotations

from functools import cache

from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

# The first four Unicode planes, excluding surrogates. They hold all letters, digits and whitespace.
_CODE_POINTS = (range(0xD800), range(0xE000, 0x40000))


@cache
def split_pattern() -> str:
    """Return the split pattern of the public byte-level vocabularies in Python ``re`` syntax."""
    letter, digit, space = map(_expand_character_class, (r"\p{L}", r"\p{N}", r"\s"))
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _expand_character_class(character_class: str) -> str:
    """Expand a character class into explicit ranges for use inside square brackets."""
    find_runs = Split(
        Regex(f"{character_class}+"), "removed", invert=True
    ).pre_tokenize_str
    runs = (
        run
        for code_points in _CODE_POINTS
        for run, _ in find_runs("".join(map(chr, code_points)))
    )
    return "".join(f"{run[0]}-{run[-1]}" for run in runs)
