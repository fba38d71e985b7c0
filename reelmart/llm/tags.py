"""An HTML tokenizer that runs in linear time, even on malformed input.

As in a browser, an unterminated tag, quote, comment or script consumes the rest of the page, so no
input is rescanned. `html.parser` rescans after each of these, so a single page can stall it.
"""

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = range(3)

_MARKUP_PATTERN = re.compile(
    r"""<(?: (?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?:\A|[\s"'])/\Z""")
# End-tag patterns for raw text elements, which contain no markup or visible page content.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Overlong references can exceed Python's int conversion limit. Like `&#0`, they are invalid.
_OVERLONG_CHAR_REFERENCE_PATTERN = re.compile(r"&#[0-9]{99,}")


def tokenize_html(html: str) -> Iterator[tuple[int, str, str]]:
    """Yield (`START`, tag, raw attributes), (`END`, tag, "") and (`TEXT`, "", unescaped text).

    Tag names are lowercased. Comments, declarations and raw text element content are skipped.
    """
    html, pos = (
        _OVERLONG_CHAR_REFERENCE_PATTERN.sub("&#0", html.removeprefix("\ufeff")),
        0,
    )
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield TEXT, "", unescape(html[pos : match.start()])
        (slash, tag, raw_attributes), pos = match.groups(""), match.end()
        tag = tag.lower()
        if slash:
            yield END, tag, ""
        elif tag:
            yield START, tag, raw_attributes
            if raw_attributes.endswith("/") and _SELF_CLOSING_PATTERN.search(
                raw_attributes
            ):
                yield END, tag, ""
            elif tag in _RAW_TEXT_END_PATTERNS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                pos = end_match.start() if end_match else len(html)
    if pos < len(html):
        yield TEXT, "", unescape(html[pos:])


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Map lowercased attribute names to values, keeping the first value of a duplicate name."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    return {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in matches
    }
