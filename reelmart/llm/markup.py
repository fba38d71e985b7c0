"""Parse an HTML page into containers and text blocks."""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate

from reelmart.llm.tags import END, START, parse_attributes, tokenize_html

# Tags grouped by their role in text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = BOILERPLATE_TAGS | set(
    "article blockquote center div dl main ol section table td ul".split()
)
BLOCK_TAGS = CONTAINER_TAGS | set(
    "address br caption dd details dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr "
    "legend li p pre summary tbody tfoot th thead tr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Start tags mapped to the open elements they implicitly close.
IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
# Keywords in a class, id or role that indicate adverts and other boilerplate.
ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | set(
    "alert alertdialog aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr header "
    "masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup "
    "recommended related replies reply share sharing sidebar signup social subscribe toolbar "
    "topbar widget".split()
)
# Classes that describe an element's state or subject, such as has-sidebar or comments-open.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:has|is|no|with|without|tag|category)[-_]|.*[-_](?:open|closed|enabled|disabled)$"
)
# Path segments that indicate an article, and those that may wrap the whole page.
_ARTICLE_PATTERN = re.compile(r"\b(?:article|entry|post|story)\b")
_LAYOUT_WRAPPER_PATTERN = re.compile(r"^form\b|^div\b.*(?:[-_]sidebar|sidebar[-_])")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[^\W_]+")

# Text's contribution to a container's score decays by this factor per nesting level.
DECAY = 0.8
# Score multipliers for containers that are marked up as an article or contain a title.
ARTICLE_BONUS, TITLE_BONUS = 2.0, 1.5
MENU_LINK_SHARE = 0.8


@dataclass
class Container:
    """An element that groups text blocks. `key` hashes its path of normalised tags and classes."""

    tag: str
    step: str
    key: int
    parent: int
    is_article: bool = False
    is_chrome: bool = False
    has_title: bool = False
    has_main: bool = False
    links: int = 0
    paragraphs: int = 0
    chars: int = 0
    link_chars: int = 0
    heading_chars: int = 0
    mass: float = 0.0
    text_hash: int = 0

    @property
    def is_named(self) -> bool:
        return self.step != self.tag

    @property
    def is_box(self) -> bool:
        """Whether this may hold template text: a non-article div or section with a class or id."""
        is_article_like = self.is_article or self.has_title
        return self.tag in ("div", "section") and self.is_named and not is_article_like

    @property
    def prose_chars(self) -> int:
        return self.chars - self.heading_chars

    @property
    def score(self) -> float:
        return self.mass * ARTICLE_BONUS**self.is_article * TITLE_BONUS**self.has_title

    def absorb(self, descendant: "Container", depth: int = 1) -> None:
        """Merge in the text statistics of a descendant `depth` levels below this container."""
        self.has_title |= descendant.has_title
        self.has_main |= descendant.has_main
        self.links += descendant.links
        self.paragraphs += descendant.paragraphs
        self.chars += descendant.chars
        self.link_chars += descendant.link_chars
        self.heading_chars += descendant.heading_chars
        self.mass += DECAY**depth * descendant.mass
        self.text_hash += descendant.text_hash


@dataclass(frozen=True)
class TextBlock:
    """A run of text between block-level tags, with whitespace collapsed."""

    text: str
    container: int
    is_heading: bool


class Page:
    """A parsed page. `containers` are in document order, so parents precede their children."""

    def __init__(self, html: str):
        self.containers = [Container("body", "body", 0, 0)]
        self.blocks: list[TextBlock] = []
        # One (tag, container index, block tag, visibility) entry per open element.
        self._stack = [("body", 0, "body", True)]
        self._open = Counter()
        self._text: list[str] = []
        self._link_chars = 0
        self._read(html)
        self._sum_up()
        if (index := self._buried_article()) is not None:
            self._release(index)

    def candidates(self) -> list[int]:
        """Return the indices of article candidates: the containers outside all boilerplate."""
        return [
            index for index, included in enumerate(self._below({0}, ())) if included
        ]

    def best(self) -> int:
        """Return the index of the highest-scoring candidate, preferring the outermost on ties."""
        return max(self.candidates(), key=lambda index: self.containers[index].score)

    def path(self, index: int) -> str:
        """Return a container's normalised path, such as `body/div.post-#/article`."""
        return "/".join(
            reversed([container.step for container in self._outward(index)])
        )

    def boxes(self) -> dict[int, int]:
        """Hash the path and text for each path key whose text is only in `is_box` containers."""
        text_hashes, non_box_keys = Counter(), set()
        for container in map(self.containers.__getitem__, self.candidates()):
            if container.chars and container.is_box:
                text_hashes[container.key] += container.text_hash
            elif container.chars:
                non_box_keys.add(container.key)
        return {
            key: _hash(f"{key}={text_hash}")
            for key, text_hash in text_hashes.items()
            if key not in non_box_keys
        }

    def shares(self, root: int) -> dict[int, float]:
        """Return the fraction of the non-heading text in `root` that falls under each path key."""
        chars_by_key = Counter()
        for container, included in zip(self.containers, self._below({root}, ())):
            if included:
                chars_by_key[container.key] += container.prose_chars
        return {
            key: chars / (self.containers[root].prose_chars or 1)
            for key, chars in chars_by_key.items()
        }

    def stories_beside(self, keys: Collection[int], root: int) -> dict[int, int]:
        """For each path key, hash the longest paragraph outside it, preferring those in `root`.

        Duplicates of an article share this fingerprint even if their titles or dates differ.
        """
        if not keys:
            return {}
        is_content = self._below({0}, ())
        in_root = self._below({root}, ())
        empty_rank = (False, 0, "")
        ranked_blocks = [
            ((in_root[block.container], len(block.text), block.text), block.container)
            for block in self.blocks
            if is_content[block.container] and not block.is_heading
        ]
        # Only paths that contain the top-ranked paragraph need a fallback paragraph.
        ancestors = list(self._outward(max(ranked_blocks, default=(empty_rank, 0))[1]))
        depths = {
            container.key: depth for depth, container in enumerate(reversed(ancestors))
        }
        branch_depths = [0]
        best_by_depth = [empty_rank] * len(ancestors)
        for container in self.containers[1:]:
            branch_depths.append(
                depths.get(container.key, branch_depths[container.parent])
            )
        for rank, index in ranked_blocks:
            best_by_depth[branch_depths[index]] = max(
                best_by_depth[branch_depths[index]], rank
            )
        outside_texts = [
            text for _, _, text in accumulate(best_by_depth, max, initial=empty_rank)
        ]
        hashes = {text: _hash(text) for text in set(outside_texts)}
        return {key: hashes[outside_texts[depths.get(key, -1)]] for key in keys}

    def around_parts(self, key: int, root: int) -> int | None:
        """Return the lowest common ancestor of the containers in `root` with path key `key`.

        Only non-empty containers without a class or id count. Returns None if fewer than two match.
        """
        indices = {
            index
            for index, (container, included) in enumerate(
                zip(self.containers, self._below({root}, ()))
            )
            if included
            and container.key == key
            and container.chars
            and not container.is_named
        }
        if len(indices) < 2:
            return None
        while len(indices) > 1:
            indices = {self.containers[index].parent for index in indices}
        return indices.pop()

    def text(self, key: int, skipped_keys: Collection[int] = ()) -> str:
        """Extract the text of all candidates with the given path key.

        Containers without a class or id may share a path by accident, so only the highest-scoring
        one is used. A section is part of a larger text, so its sibling sections are included.
        """
        roots = [
            index for index in self.candidates() if self.containers[index].key == key
        ]
        best = max(roots, key=lambda index: self.containers[index].score)
        if self.containers[best].step == "section":
            parent = self.containers[best].parent
            roots = [
                index for index in roots if self.containers[index].parent == parent
            ]
        elif not self.containers[best].is_named:
            roots = [best]
        return self.text_in(set(roots), skipped_keys)

    def text_in(
        self, roots: Collection[int], skipped_keys: Collection[int] = ()
    ) -> str:
        """Extract the text under `roots`, excluding boilerplate and skipped paths.

        Headings in an article's own header are retained.
        """
        included = self._below(roots, skipped_keys)

        def is_article_heading(block: TextBlock) -> bool:
            container = self.containers[block.container]
            in_article = container.parent != 0 and included[container.parent]
            return block.is_heading and "header" in container.step and in_article

        return "\n".join(
            b.text
            for b in self.blocks
            if included[b.container] or is_article_heading(b)
        )

    def _read(self, html: str) -> None:
        for kind, tag, content in tokenize_html(html):
            if kind == START:
                self._start(tag, content)
            elif kind == END:
                self._end(tag)
            elif self._stack[-1][3]:
                self._text.append(content)
                if self._open["a"]:
                    self._link_chars += len(content.strip())
        # Pop unclosed hidden elements so the text before them is still flushed.
        while not self._stack[-1][3]:
            self._stack.pop()
        self._end_block()

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end_block()
            tags_to_close = IMPLIED_END_TAGS.get(tag, "").split() + ["p"] * (
                tag != "br"
            )
            while self._stack[-1][2] in tags_to_close:
                self._end(self._stack[-1][2])
        if tag in VOID_TAGS:
            return
        _, container_index, block_tag, visible = self._stack[-1]
        attrs = parse_attributes(raw_attrs) if raw_attrs else {}
        if tag == "a" and "href" not in attrs and ("name" in attrs or "id" in attrs):
            # Named anchors are not links and are often left unclosed.
            return
        hidden = (
            "hidden" in attrs
            or "style" in attrs
            and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
        )
        if tag in NON_TEXT_TAGS or hidden:
            visible, block_tag = False, tag
        elif visible and (tag in CONTAINER_TAGS or _has_word(attrs, BOILERPLATE_WORDS)):
            if tag in BLOCK_TAGS or block_tag in CONTAINER_TAGS or block_tag == "body":
                self._end_block()
                container_index = self._add_container(tag, attrs, container_index)
                block_tag = tag
            elif _has_word(attrs, ADVERT_WORDS):
                visible = False
        self._stack.append(
            (tag, container_index, tag if tag in BLOCK_TAGS else block_tag, visible)
        )
        self._open[tag] += 1
        self.containers[container_index].links += visible and tag == "a"

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open[tag]:
            if (
                self._stack[-1][1] != self._stack[-2][1]
                or self._stack[-1][0] in BLOCK_TAGS
            ):
                self._end_block()
            closed_tag = self._stack.pop()[0]
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _add_container(self, tag: str, attrs: dict[str, str], parent: int) -> int:
        classes = {
            _normalise_name(name)
            for name in _non_modifier_names(attrs.get("class", ""))
        }
        segment = ".".join([tag, *sorted(classes)])
        if not classes and attrs.get("id"):
            segment += "#" + _normalise_name(attrs["id"])
        is_main = tag == "main" or attrs.get("role") == "main"
        self.containers.append(
            Container(
                tag,
                segment,
                _hash(f"{self.containers[parent].key}/{segment}"),
                parent,
                is_article=tag == "article" or attrs.get("itemprop") == "articleBody",
                is_chrome=tag in BOILERPLATE_TAGS
                or _has_word(attrs, BOILERPLATE_WORDS),
                has_main=is_main,
            )
        )
        return len(self.containers) - 1

    def _end_block(self) -> None:
        _, container_index, tag, visible = self._stack[-1]
        if not visible or not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            self.blocks.append(TextBlock(text, container_index, tag in HEADING_TAGS))
            container = self.containers[container_index]
            link_chars = min(self._link_chars, len(text))
            container.chars += len(text)
            container.link_chars += link_chars
            container.heading_chars += len(text) * (tag in HEADING_TAGS)
            container.mass += len(text) - link_chars
            container.paragraphs += tag == "p"
            container.has_title |= tag == "h1"
            container.text_hash += _hash(text)
        self._text, self._link_chars = [], 0

    def _sum_up(self) -> None:
        """Classify boilerplate containers and roll up the others' statistics to their parents."""
        for container in self.containers[:0:-1]:
            if container.has_main and "header" not in container.step:
                container.is_chrome = False
            elif (
                container.links > 1
                and container.link_chars > MENU_LINK_SHARE * container.chars
            ):
                container.is_chrome |= not container.is_article
            if not container.is_chrome:
                self.containers[container.parent].absorb(container)

    def _buried_article(self) -> int | None:
        """Find an article inside apparent boilerplate, if the page has none outside it.

        A container qualifies if it has a title and multiple paragraphs, or if it has an
        article-like path segment and its only boilerplate ancestors are layout wrappers.
        """
        best = self.containers[self.best()]
        if best.is_article or best.has_title and best.paragraphs:
            return None
        only_wrappers, matches = [True], []
        for index, container in enumerate(self.containers[1:], 1):
            segment = container.step
            is_boilerplate = container.is_chrome
            only_wrappers.append(
                only_wrappers[container.parent]
                and (not is_boilerplate or bool(_LAYOUT_WRAPPER_PATTERN.match(segment)))
            )
            is_article_like = (
                only_wrappers[index]
                and not is_boilerplate
                and _ARTICLE_PATTERN.search(segment)
            )
            has_title_and_body = container.has_title and container.paragraphs > 1
            may_be_content = (
                container.tag not in BOILERPLATE_TAGS - {"form"}
                and "header" not in segment
            )
            if container.score > best.score and (
                is_article_like or has_title_and_body and may_be_content
            ):
                matches.append(index)
        return max(
            matches, key=lambda index: self.containers[index].score, default=None
        )

    def _release(self, index: int) -> None:
        """Reclassify a container and its ancestors as content, propagating their statistics."""
        for container in self._outward(index):
            if container.is_chrome:
                container.is_chrome = False
                for depth, ancestor in enumerate(self._outward(container.parent), 1):
                    ancestor.absorb(container, depth)
                    if ancestor.is_chrome:
                        break

    def _outward(self, index: int) -> Iterator[Container]:
        """Yield a container, then each of its ancestors up to the body."""
        while index:
            yield self.containers[index]
            index = self.containers[index].parent
        yield self.containers[0]

    def _below(
        self, roots: Collection[int], skipped_keys: Collection[int]
    ) -> list[bool]:
        included = [0 in roots]
        for index, container in enumerate(self.containers[1:], 1):
            is_eligible = not container.is_chrome and container.key not in skipped_keys
            included.append(
                index in roots or is_eligible and included[container.parent]
            )
        return included


def _non_modifier_names(names: str) -> list[str]:
    return [name for name in names.split() if not _MODIFIER_CLASS_PATTERN.match(name)]


def _has_word(attrs: dict[str, str], keywords: Collection[str]) -> bool:
    """Return whether an element's class, id or role contains any of the keywords."""
    return any(
        word.lower() in keywords
        for attribute in attrs.keys() & {"class", "id", "role"}
        for name in _non_modifier_names(attrs[attribute])
        for word in _WORD_PATTERN.findall(name)
    )


def _normalise_name(name: str) -> str:
    """Lowercase a class or id and replace its numbers and generated suffixes with `#`."""
    return _NAME_PART_PATTERN.sub(
        lambda part: part[0] if part[0].isalpha() else "#", name.lower()
    )


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)
