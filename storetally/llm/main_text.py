"""Extract the main text of web pages using wrappers inferred from all pages of each host.

A wrapper is a union-free regular expression over a page's block elements and the text segments between them. The
approach follows Crescenzi, Mecca and Merialdo, "RoadRunner" (VLDB 2001): a single page is the initial wrapper, and
aligning it with the next page generalises it just enough to cover both. Mismatched texts become slots, an element
missing from one side becomes optional, and elements that differ in number or order become a repeated group. Two
wrappers align in the same way, so each task can build partial wrappers from its own partition.

The article is read from the slots of the element where variable, non-link text is concentrated. Trees are traversed
iteratively, so pages may be nested to any depth.
"""

import json
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from hashlib import sha256
from html import unescape
from itertools import batched, count, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode_outer,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from storetally.llm.corpus import apply_text_udf, sanitize_text
from storetally.scaling import join_lookup
from storetally.storage import materialize


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text and its character count for each web page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    texts = extract_main_text(pages)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


# --- HTML tokenization and parsing ------------------------------------------------------------------------------------

# Matches a comment, an element whose content is not rendered as text, a tag with its attributes, or a declaration.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|select|svg)(?=[\s/>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|<[!?][^>]*>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
LABEL_ATTRIBUTE = re.compile(
    r"""(?i)\s(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
)
QUOTED = re.compile(r"'[^']*'|\"[^\"]*\"")
HIDDEN_FLAG = re.compile(r"(?i)\shidden(?![^\s=])")
HIDDEN_BY_VALUE = re.compile(r"""(?i)aria-hidden=["']?true|display\s*:\s*none""")
# Eight significant digits already exceed the Unicode range, and Python rejects integers with thousands of digits.
DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Block elements either hold prose or define the page layout. All other elements are inline.
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | set(
    "p ul ol li dl dt dd blockquote pre figure figcaption caption address summary".split()
)
CONTAINER_TAGS = set(
    "div section article main table thead tbody tfoot tr td th center details fieldset hgroup form".split()
)
BOILERPLATE_TAGS = set("nav header footer aside menu dialog button".split())
BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | (BOILERPLATE_TAGS - {"button"})
BREAKS = {"br", "hr"}
VOID = set(
    "area base col embed img input link meta source track wbr html head body".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}
# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog disqus foot footer header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply respond share side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Words that mark a header as part of the article, as in "entry-header".
ARTICLE_WORDS = set("article entry post story".split())
# Boilerplate signal strength: weak for a keyword in the middle of a longer name, strong for an explicit name or tag.
HINTED, NAMED = 1, 2
# Sentinel for the start tag of inline boilerplate that has no usable end tag and so extends to the next block.
BOILERPLATE_OPEN_MARKER = "#clutter"

# (preceding text, end-tag slash, tag name, attributes)
Token = tuple[str, str | None, str | None, str | None]


class TextSegment(NamedTuple):
    """A text block and its position in the page, with character references decoded and whitespace collapsed."""

    place: int
    value: str
    link_chars: int


@dataclass(slots=True)
class Element:
    """A block element. ``label`` combines its tag with the words of its class, falling back to its id."""

    tag: str
    label: str
    clutter: int = 0
    children: list["Element | Text"] = field(default_factory=list)


def parse_page(html: str) -> tuple[Element, list[TextSegment]]:
    """Parse HTML into a root element and ordered text segments, tolerating unclosed, unmatched and truncated tags."""
    stack = [Element("html", "html")]
    open_counts = Counter()
    texts = []
    fragments = []
    link_chars = 0
    in_link = False
    in_boilerplate = False
    for text, closing, tag, attributes in _remove_inline_boilerplate(_tokens(html)):
        if text and not in_boilerplate:
            fragments.append(unescape(DECIMAL_REFERENCE.sub(r"&#\1", text)))
            link_chars += len(text) * in_link
        if tag not in BLOCK_TAGS and tag not in BREAKS:
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
            in_boilerplate = in_boilerplate or tag == BOILERPLATE_OPEN_MARKER
            continue

        if fragments and (value := " ".join("".join(fragments).split())):
            texts.append(TextSegment(len(texts), value, min(link_chars, len(value))))
            stack[-1].children.append(texts[-1])
        fragments = []
        link_chars = 0
        in_boilerplate = False
        if closing and open_counts[tag]:
            in_link, remaining = False, open_counts[tag] - 1
            while open_counts[tag] > remaining:
                open_counts[stack.pop().tag] -= 1
        elif not closing and tag in BLOCK_TAGS:
            while stack[-1].tag == "p" or stack[-1].tag in IMPLICITLY_CLOSED_BY.get(
                tag, ()
            ):
                open_counts[stack.pop().tag] -= 1
            element = _build_element(
                tag, attributes, in_article=open_counts["article"] > 0
            )
            stack[-1].children.append(element)
            stack.append(element)
            open_counts[tag] += 1
    return stack[0], texts


def _tokens(html: str) -> Iterator[Token]:
    """Tokenize HTML, lowercasing tags and appending a final ``br``. Comments, scripts and similar have no tag name."""
    parts = batched([*TOKEN.split(html), None, "", "br", ""], TOKEN.groups + 1)
    return (
        (text, closing, tag and tag.lower(), attributes)
        for text, _, closing, tag, attributes in parts
    )


def _remove_inline_boilerplate(tokens: Iterator[Token]) -> list[Token]:
    """Remove inline and custom elements explicitly marked as boilerplate, including their content.

    Elements that enclose a headline or the article are layout containers and are kept. Inside code, names like
    "comment" are syntax-highlighting classes and are ignored.
    """
    filtered = []
    start_indices = defaultdict(list)
    in_code = False
    last_landmark = -1
    for text, closing, tag, attributes in tokens:
        if tag in ("pre", "code"):
            in_code = not closing
        elif tag in ("h1", "article", "main"):
            last_landmark = len(filtered)
        elif tag and not (
            tag in BLOCK_TAGS
            or tag in BREAKS
            or tag in VOID
            or attributes.endswith("/")
        ):
            if closing:
                start = start_indices[tag].pop() if start_indices[tag] else -1
                if (
                    last_landmark < start < len(filtered)
                    and filtered[start][2] == BOILERPLATE_OPEN_MARKER
                ):
                    text = filtered[start][0]
                    del filtered[start:]
            elif not in_code and _build_element(tag, attributes).clutter == NAMED:
                start_indices[tag].append(len(filtered))
                tag = BOILERPLATE_OPEN_MARKER
            elif start_indices[tag]:
                start_indices[tag].append(-1)
        filtered.append((text, closing, tag, attributes))
    return filtered


def _build_element(tag: str, attributes: str, in_article: bool = False) -> Element:
    tag_signal = NAMED * (tag in BOILERPLATE_TAGS or tag == "form")
    if not attributes:
        return Element(tag, tag, tag_signal * (tag != "header" or not in_article))
    names = {}
    for attr, *values in LABEL_ATTRIBUTE.findall(attributes):
        # Ignore names like "has-sidebar" or "tag-social", which describe the page rather than the element.
        cleaned = re.sub(
            r"\b(?:has|with|no|tag|category)[-_]\S+", "", "".join(values)
        ).split()
        names[attr.lower()] = [
            [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
            for name in cleaned
        ]
    if tag in HEADINGS:
        # Ignore heading ids, which are slugs of the heading text, as in "related-work".
        names.pop("id", None)

    attr_signal = 0
    for words in (words for attr_names in names.values() for words in attr_names):
        in_article = in_article or not ARTICLE_WORDS.isdisjoint(words)
        for idx, word in enumerate(words):
            if word in BOILERPLATE_WORDS and not (word == "header" and in_article):
                attr_signal = max(
                    attr_signal, HINTED if 0 < idx < len(words) - 1 else NAMED
                )
    if HIDDEN_BY_VALUE.search(attributes) or HIDDEN_FLAG.search(
        QUOTED.sub("", attributes)
    ):
        attr_signal = NAMED
    label = ".".join(
        [
            tag,
            *(
                word
                for words in names.get("class") or names.get("id", ())
                for word in words
            ),
        ]
    )
    return Element(
        tag, label, max(attr_signal, tag_signal * (tag != "header" or not in_article))
    )


# --- Wrapper construction and alignment -------------------------------------------------------------------------------

TEXT = "#text"
# A text counts as template text once it appears in its slot on all pages, including at least this many distinct ones.
MAX_SAMPLE_PAGES = 4
# Containers that are identified by position when they have no class or id.
INDEXED_TAGS = ("div", "td")
# A path prefix with this many segments is replaced by its hash, so paths stay short at any depth.
MAX_PATH_SEGMENTS = 32


class Slot(NamedTuple):
    """Text statistics for one wrapper position, aggregated across pages.

    ``fixed`` holds the (checksum, length) of the texts that every page has at this position, and ``witnesses``
    identifies a sample of those pages. ``texts`` is populated only in single-page wrappers.
    """

    chars: int
    link_chars: int
    fixed: frozenset[tuple[int, int]]
    witnesses: frozenset[int]
    texts: Sequence[TextSegment] = ()

    @property
    def template(self) -> frozenset[tuple[int, int]]:
        """Fingerprints of texts that are constant across distinct pages. Duplicate pages do not count as evidence."""
        return self.fixed if len(self.witnesses) >= MAX_SAMPLE_PAGES else frozenset()


class Node(NamedTuple):
    """A wrapper node: an element with its child groups, or a text slot. ``kind`` is unique among siblings."""

    kind: str
    tag: str
    clutter: int
    pages: int
    body: tuple["Group", ...]
    slot: Slot | None

    def children(self) -> Iterator["Node"]:
        return (node for group in self.body for node in group.nodes)

    def descendants(self) -> list["Node"]:
        """Return this node and all its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes.extend(node.children())
        return nodes

    def __str__(self) -> str:
        return (
            TEXT
            if self.slot
            else f"<{self.tag}>{''.join(map(str, self.body))}</{self.tag}>"
        )


class Group(NamedTuple):
    """A single node, or several optional nodes that repeat together and so may appear in any order."""

    nodes: tuple[Node, ...]
    optional: bool
    repeated: bool

    def __str__(self) -> str:
        inner = (
            "".join(f"({node})?" for node in self.nodes)
            if len(self.nodes) > 1
            else str(self.nodes[0])
        )
        suffix = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){suffix}" if suffix else inner


def text_mark(text: TextSegment) -> tuple[int, int]:
    """Return the (checksum, length) fingerprint of a text segment."""
    return zlib.crc32(text.value.encode()), len(text.value)


def page_wrapper(html: str) -> Node:
    """Build the wrapper for a single page, merging siblings of the same kind into a repeated group."""
    root, texts = parse_page(html)
    longest = max(
        texts, key=lambda text: len(text.value), default=TextSegment(0, "", 0)
    )
    return _merge_page_items(root, frozenset(text_mark(longest)[:1]))


def align(one: Node, other: Node) -> Node:
    """Merge two wrappers into one that matches every page matched by either."""
    roots = {}
    pairs = [(one, other, roots, {})]
    for left, right, _, aligned in pairs:
        if left.body:
            by_kind = {node.kind: node for node in right.children()}
            pairs += [
                (node, by_kind[node.kind], aligned, {})
                for node in left.children()
                if node.kind in by_kind
            ]
    for left, right, siblings, aligned in reversed(pairs):
        body = (
            ()
            if left.slot
            else tuple(_align_child_groups(left.body, right.body, aligned))
        )
        slot = left.slot and _merge_slots(left.slot, right.slot)
        siblings[left.kind] = Node(*left[:3], left.pages + right.pages, body, slot)
    return roots[one.kind]


def _merge_slots(left: Slot, right: Slot) -> Slot:
    sample_ids = frozenset(sorted(left.witnesses | right.witnesses)[:MAX_SAMPLE_PAGES])
    return Slot(
        left.chars + right.chars,
        left.link_chars + right.link_chars,
        left.fixed & right.fixed,
        sample_ids,
    )


def flatten_wrapper(wrapper: Node) -> Iterator[tuple[str, Node]]:
    """Yield (path, node) for every node, with children reduced to ordered stubs. A path lists kinds from the root."""
    stack = [("html", wrapper)]
    while stack:
        path, node = stack.pop()
        stubs = (
            tuple(child._replace(body=(), slot=None) for child in group.nodes)
            for group in node.body
        )
        yield path, node._replace(
            body=tuple(
                group._replace(nodes=nodes) for group, nodes in zip(node.body, stubs)
            )
        )
        stack += [
            (f"{_child_path_prefix(path)} {child.kind}", child)
            for child in node.children()
        ]


def _child_path_prefix(path: str) -> str:
    """Return the path prefix for a node's children. Child paths always sort after the parent path."""
    if path.count(" ") < MAX_PATH_SEGMENTS:
        return path
    hash_count = int(path[1:9]) if path.startswith("~") else 0
    return f"~{hash_count + 1:08d}{sha256(path.encode()).hexdigest()}"


def encode(wrapper: Node) -> bytes:
    """Serialize a wrapper as compressed JSON in breadth-first order, omitting page text."""

    def serialize_node(node: Node) -> list:
        body = [[len(group.nodes), *group[1:]] for group in node.body]
        return [
            *node[:4],
            body,
            node.slot
            and [*node.slot[:2], sorted(node.slot.fixed), sorted(node.slot.witnesses)],
        ]

    return zlib.compress(
        json.dumps(list(map(serialize_node, wrapper.descendants()))).encode()
    )


def decode(encoded: bytes) -> Node:
    """Deserialize a wrapper produced by :func:`encode`."""
    nodes = json.loads(zlib.decompress(encoded))
    child_offset = len(nodes)
    for idx in reversed(range(len(nodes))):
        *head, body, slot = nodes[idx]
        groups = []
        for size, *flags in reversed(body):
            child_offset -= size
            groups.append(
                Group(tuple(nodes[child_offset : child_offset + size]), *flags)
            )
        slot = slot and Slot(
            *slot[:2], frozenset(map(tuple, slot[2])), frozenset(slot[3])
        )
        nodes[idx] = Node(*head, tuple(reversed(groups)), slot)
    return nodes[0]


def _merge_page_items(root: Element, sample_ids: frozenset[int]) -> Node:
    """Build a wrapper tree, merging a page's items that share a kind and parent path into one node."""
    roots, pending = {}, []
    queue = [("html", [root], roots)]
    for kind, items, siblings in queue:
        if kind == TEXT:
            chars = sum(len(text.value) for text in items)
            link_chars = sum(text.link_chars for text in items)
            slot = Slot(
                chars, link_chars, frozenset(map(text_mark, items)), sample_ids, items
            )
            siblings[TEXT] = Node(TEXT, TEXT, 0, 1, (), slot)
            continue
        children_by_kind, sequences, nodes = {}, {}, {}
        for element in items:
            kinds = _get_child_kinds(element)
            sequences[kinds] = None
            for child_kind, child in zip(kinds, element.children):
                children_by_kind.setdefault(child_kind, []).append(child)
        queue += [
            (child_kind, children, nodes)
            for child_kind, children in children_by_kind.items()
        ]
        pending.append((kind, items[0], sequences, nodes, siblings))

    for kind, element, sequences, nodes, siblings in reversed(pending):
        body, *other_bodies = (
            tuple(_find_repeating_groups(kinds, nodes)) for kinds in sequences
        )
        for other in other_bodies:
            body = tuple(_align_child_groups(body, other, nodes))
        siblings[kind] = Node(kind, element.tag, element.clutter, 1, body, None)
    return roots["html"]


def _get_child_kinds(parent: Element) -> tuple[str, ...]:
    kinds = (
        TEXT if isinstance(child, TextSegment) else child.label + "!" * child.clutter
        for child in parent.children
    )
    indices = count()
    return tuple(
        [f"{kind}:{next(indices)}" if kind in INDEXED_TAGS else kind for kind in kinds]
    )


def _find_repeating_groups(
    kinds: Sequence[str], nodes: dict[str, Node]
) -> Iterator[Group]:
    """Group siblings so that everything from the first to the last occurrence of a kind repeats together."""
    last_index, start, end = {kind: idx for idx, kind in enumerate(kinds)}, 0, 0
    for idx, kind in enumerate(kinds):
        end = max(end, last_index[kind])
        if idx == end:
            yield Group(
                tuple(nodes[name] for name in dict.fromkeys(kinds[start : end + 1])),
                False,
                end > start,
            )
            start = idx + 1


def _align_child_groups(
    left: Sequence[Group], right: Sequence[Group], aligned: Mapping[str, Node]
) -> Iterator[Group]:
    """Align two sequences of child groups. ``aligned`` maps each kind present on both sides to its merged node."""
    left_index = {
        node.kind: idx for idx, group in enumerate(left) for node in group.nodes
    }
    right_index = {
        node.kind: idx for idx, group in enumerate(right) for node in group.nodes
    }

    def find_match_end(groups: Sequence[Group], index_by_kind: dict[str, int]) -> int:
        return 1 + max(
            index_by_kind.get(node.kind, -1) for group in groups for node in group.nodes
        )

    i = j = 0
    while i < len(left) or j < len(right):
        if i < len(left) and not find_match_end(left[i : i + 1], right_index):
            yield left[i]._replace(optional=True)
            i += 1
        elif not find_match_end(right[j : j + 1], left_index):
            yield right[j]._replace(optional=True)
            j += 1
        else:
            # Extend both ranges until none of their kinds occurs in a later group.
            end_i, end_j = i + 1, j
            while (next_end_j := find_match_end(left[i:end_i], right_index)) > end_j:
                end_i = find_match_end(right[j:next_end_j], left_index)
                end_j = next_end_j
            yield _merge_groups(left[i:end_i], right[j:end_j], aligned)
            i, j = end_i, end_j


def _merge_groups(
    left: Sequence[Group], right: Sequence[Group], aligned: Mapping[str, Node]
) -> Group:
    nodes = {
        node.kind: aligned.get(node.kind, node)
        for group in (*left, *right)
        for node in group.nodes
    }
    optional = any(
        all(group.optional or len(group.nodes) > 1 for group in side)
        for side in (left, right)
    )
    return Group(
        tuple(nodes.values()),
        optional,
        len(nodes) > 1 or left[0].repeated or right[0].repeated,
    )


# --- Content scoring and article selection ----------------------------------------------------------------------------

LANDMARKS = ("article", "main")
# Tags that mark a repeated element as an article section rather than a record such as a comment or a teaser.
SECTION_TAGS = ("h1", "h2", "h3", "ul", "ol", "pre", "table")
# Score multipliers for text near a landmark or heading. The weight of repeated records is divided by EMPHASIS.
EMPHASIS, SUBHEADING_EMPHASIS = 8, 3
# The article search descends into an element whose score exceeds its siblings' combined score by this factor.
DOMINANCE_RATIO = 2
LINK_LIST_SHARE = 0.7

# Inclusion rules: keep a text always, only if article text directly follows it, or only if article text surrounds it.
SURE, IF_LEADING, IF_ENCLOSED = range(3)


class Area(NamedTuple):
    """Content statistics for a wrapper node across all pages that contain it. Character counts are per-page means.

    ``weight`` measures the text that is not template, link or boilerplate, and ``tags`` are its enclosing elements.
    """

    chars: float
    link_chars: float
    weight: float
    tags: frozenset[str]
    template: frozenset[tuple[int, int]]
    has_template: bool
    children: dict[str, "Area"]
    repeated: bool = False
    clutter: bool = False

    @property
    def is_marked(self) -> bool:
        """Whether the area contains a headline or landmark that indicates the article."""
        return not self.tags.isdisjoint(("h1", *LANDMARKS))

    @property
    def pull(self) -> float:
        heading_boost = (
            EMPHASIS
            if "h1" in self.tags
            else SUBHEADING_EMPHASIS if "h2" in self.tags else 1
        )
        return (
            self.weight
            * heading_boost
            * (1 if self.tags.isdisjoint(LANDMARKS) else EMPHASIS)
        )


def score_wrapper(wrapper: Node) -> Area:
    """Score every node of a wrapper bottom-up and return the root of the resulting area tree."""
    areas = {}
    for node in reversed(wrapper.descendants()):
        areas[id(node)] = score_node(
            node, {child.kind: areas[id(child)] for child in node.children()}
        )
    return areas[id(wrapper)]


def score_node(node: Node, child_areas: Mapping[str, Area]) -> Area:
    """Compute a node's area from its children's areas, keyed by kind."""
    if node.slot:
        chars = node.slot.chars / node.pages
        link_chars = node.slot.link_chars / node.pages
        template = node.slot.template
        weight = max(chars - link_chars - sum(length for _, length in template), 0)
        return Area(
            chars, link_chars, weight, frozenset(), template, bool(template), {}
        )

    # Treat unnamed containers as fixed layout, unless more than one of them is missing from some pages.
    count_varies = (
        sum(":" in child.kind and child.pages < node.pages for child in node.children())
        > 1
    )
    children = {}
    for group in node.body:
        for child in group.nodes:
            repeats = group.repeated or (count_varies and ":" in child.kind)
            children[child.kind] = (
                _mark_repeated(child, child_areas[child.kind])
                if repeats
                else child_areas[child.kind]
            )

    content_weight = sum(
        children[child.kind].weight for child in node.children() if not child.clutter
    )
    tags, has_template = set(), False
    chars = link_chars = weight = 0.0
    for child in node.children():
        area = children[child.kind] = _classify_boilerplate(
            child, children[child.kind], content_weight
        )
        if not area.clutter:
            page_fraction = child.pages / node.pages
            chars += area.chars * page_fraction
            link_chars += area.link_chars * page_fraction
            weight += area.weight * page_fraction
            tags = tags | area.tags
            has_template = has_template or area.has_template
    if weight or tags:
        tags.add(node.tag)
    # A constant h2, such as "Ingredients", introduces an article section rather than a template widget.
    has_template = has_template and node.tag != "h2"
    return Area(
        chars,
        link_chars,
        weight * (node.tag != "h1"),
        frozenset(tags),
        frozenset(),
        has_template,
        children,
    )


def _classify_boilerplate(node: Node, area: Area, sibling_weight: float) -> Area:
    """Flag boilerplate using names as a prior: prose overrides a weak signal, and enclosing the article any name."""
    if not node.clutter:
        return area
    is_prose = "p" in area.tags and 2 * area.weight > area.chars
    has_article = "main" in area.tags or (
        "h1" in area.tags and ("article" in area.tags or area.weight > sibling_weight)
    )
    return area._replace(
        clutter=node.tag in BOILERPLATE_TAGS
        or not (has_article or (is_prose and node.clutter == HINTED))
    )


def extract_article_text(page: Node, site_area: Area) -> str:
    """Return the page's text segments from its site's article slots, in document order, one per line."""
    candidates = sorted(
        _extract_content_texts(_find_article_elements(page, site_area)), reverse=True
    )
    content_positions = [text.place for text, rule in candidates if rule == SURE]
    selected = []
    for text, rule in candidates:
        precedes_content = (
            rule == IF_LEADING and selected and selected[-1].place == text.place + 1
        )
        if (
            rule == SURE
            or precedes_content
            or (rule == IF_ENCLOSED and selected and content_positions[-1] < text.place)
        ):
            selected.append(text)
    return "\n".join(text.value for text in reversed(selected))


def _mark_repeated(node: Node, area: Area) -> Area:
    is_record = (
        node.tag in ("div", "li", "article")
        and len(area.children) > 1
        and area.tags.isdisjoint(SECTION_TAGS)
    )
    if is_record:
        area = area._replace(
            weight=area.weight / EMPHASIS, tags=area.tags.difference(LANDMARKS)
        )
    return area._replace(repeated=True)


def _find_article_elements(
    node: Node, area: Area
) -> list[tuple[Node, Area, Area, bool]]:
    """Descend from the root while one container dominates, then select all its children. Ties stop the descent.

    Return (node, area, parent area, whether it is inside an ``article``) for each article element.
    """
    elements = []
    while True:
        children = _match_site_areas(node, area)
        containers = [
            (child, stats) for child, stats in children if child.tag in CONTAINER_TAGS
        ]
        best, best_area = max(
            containers, key=lambda container: container[1].pull, default=(None, None)
        )
        dominant = best and best_area.pull > DOMINANCE_RATIO * sum(
            stats.pull for child, stats in children if child is not best
        )
        has_h1 = any(child.tag == "h1" and stats.is_marked for child, stats in children)
        is_root, is_article = node.tag == "html", node.tag == "article"
        if (
            is_article
            or not dominant
            or (
                not best_area.is_marked
                and (best_area.repeated or (has_h1 and not is_root))
            )
        ):
            return elements + [
                (child, stats, area, is_article) for child, stats in children
            ]

        # Also include the headline, and any prose next to a container that has no headline or landmark.
        for child, stats in children:
            is_lead = (
                child.tag not in CONTAINER_TAGS
                and not best_area.is_marked
                and (has_h1 or not is_root)
            )
            if is_lead or "h1" in stats.tags - best_area.tags:
                elements.append((child, stats, area, False))
        node, area = best, best_area


def _extract_content_texts(
    elements: list[tuple[Node, Area, Area, bool]],
) -> Iterator[tuple[TextSegment, int]]:
    """Yield (text, inclusion rule), skipping template text and minor widgets with record lists or template captions."""
    stack = [(*element, SURE, False) for element in elements]
    while stack:
        node, area, parent_area, in_article, rule, in_subheading = stack.pop()
        if node.slot:
            for text in node.slot.texts:
                if not area.template or text_mark(text) not in area.template:
                    yield text, rule
                elif in_subheading:
                    yield text, IF_LEADING
            continue

        is_list = node.tag in ("ul", "ol")
        if (is_list or node.tag in CONTAINER_TAGS) and "h1" not in area.tags:
            is_widget = area.weight * EMPHASIS <= area.chars or (
                area.has_template and node.tag == "div"
            )
            if area.link_chars > LINK_LIST_SHARE * area.chars:
                rule = rule if in_article and node.tag != "div" else IF_ENCLOSED
            elif is_widget and 2 * area.weight < parent_area.weight:
                continue
        context = (
            in_article or node.tag == "article",
            rule,
            node.tag in HEADINGS and node.tag != "h1",
        )
        stack += [
            (child, stats, area, *context)
            for child, stats in _match_site_areas(node, area)
        ]


def _match_site_areas(node: Node, area: Area) -> list[tuple[Node, Area]]:
    """Pair non-boilerplate children with their site areas. Children missing from the site wrapper are scored alone."""

    def get_area(child: Node) -> Area:
        return area.children.get(child.kind) or _classify_boilerplate(
            child, score_wrapper(child), area.weight
        )

    return [
        (child, stats)
        for child in node.children()
        if not (stats := get_area(child)).clutter
    ]


# --- Per-host wrapper inference and text extraction -------------------------------------------------------------------

PARTIAL_WRAPPER_SCHEMA = "host string, wrapper binary, full boolean"
WRAPPER_SCHEMA = "host string, wrapper binary, path string, area string"
# Number of salt buckets for pre-aggregating a host's partial wrappers, so no task receives one from every other task.
LANES = 32
# Maximum number of wrappers a task keeps in memory, and the number of alignments between wrapper size checks.
OPEN_HOSTS, COUNT_EVERY = 256, 16
NODES_PER_BATCH = 1024


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host without user info or port, or null if the URL has no host."""
    host = regexp_extract(
        url, r"^\s*(?:[^/?#:]*:?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)", 1
    )
    return nullif(lower(host), lit(""))


def infer_wrappers(pages: DataFrame, max_nodes: int = 2000) -> DataFrame:
    """Infer one (``host``, ``wrapper``) from all pages (``url``, ``html``) of each host.

    Each task aligns its own partition and only wrappers are shuffled, so a host may have any number of pages.
    A wrapper with more than ``max_nodes`` nodes is stored as one row per node, with its ``path`` and ``area``; only
    the root row has a ``wrapper``, holding the root without children. The limit bounds memory without dropping data.
    """

    def is_oversized(wrapper: Node) -> bool:
        return len(wrapper.descendants()) > max_nodes

    def encode_batch(wrappers: dict[str, Node]) -> pa.RecordBatch:
        encoded = pa.array(map(encode, wrappers.values()), pa.binary())
        oversized = pa.array(map(is_oversized, wrappers.values()), pa.bool_())
        return pa.record_batch(
            {
                "host": pa.array(list(wrappers), pa.string()),
                "wrapper": encoded,
                "full": oversized,
            }
        )

    def align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers = {}
        for host, html in _iter_rows(batches):
            if len(wrappers) == OPEN_HOSTS and host not in wrappers:
                yield encode_batch(wrappers)
                wrappers = {}
            page = page_wrapper(html)
            wrappers[host] = align(wrappers[host], page) if host in wrappers else page
            if wrappers[host].pages % COUNT_EVERY == 0 and is_oversized(wrappers[host]):
                yield encode_batch({host: wrappers.pop(host)})
        yield encode_batch(wrappers)

    def align_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for host, partials in groupby(_iter_rows(batches), itemgetter(0)):
            wrapper = None
            for _, encoded, oversized in partials:
                if oversized:
                    yield pa.record_batch(
                        {"host": [host], "wrapper": [encoded], "full": [True]}
                    )
                    continue
                wrapper = (
                    align(wrapper, decode(encoded)) if wrapper else decode(encoded)
                )
                if is_oversized(wrapper):
                    yield encode_batch({host: wrapper})
                    wrapper = None
            if wrapper:
                yield encode_batch({host: wrapper})

    partials = (
        pages.select(url_host("url"), sanitize_text("html"))
        .toDF("host", "html")
        .dropna()
    )
    partials = partials.mapInArrow(align_pages, PARTIAL_WRAPPER_SCHEMA)
    # Derive the salt from the partition id, so a retried task sends its wrappers to the same shuffle partitions.
    # Oversized wrappers pass through unmerged and are hash-distributed across all tasks.
    for salt in (spark_partition_id() % LANES, lit(0)):
        salted = partials.withColumn(
            "lane", when(col("full"), xxhash64("wrapper")).otherwise(salt)
        )
        shuffled = salted.repartition("host", "lane").drop("lane")
        partials = shuffled.sortWithinPartitions("host", "wrapper").mapInArrow(
            align_wrappers, PARTIAL_WRAPPER_SCHEMA
        )
    partials = materialize(partials)

    large_hosts = partials.filter(col("full")).select("host").distinct()
    by_host = partials.select(
        "host",
        "wrapper",
        *(lit(None).cast("string").alias(name) for name in ("path", "area")),
    )
    if large_hosts.isEmpty():
        return by_host
    by_node = _compute_node_areas(partials.join(large_hosts, "host", "left_semi"))
    wrappers = by_host.join(large_hosts, "host", "left_anti").unionByName(by_node)
    return materialize(wrappers.sortWithinPartitions("host", "path"))


def _compute_node_areas(partials: DataFrame) -> DataFrame:
    """Align and score each host's partial wrappers node by node, without holding the merged wrapper in memory."""

    def explode_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for host, encoded in _iter_rows(batches):
            paths, nodes = zip(*flatten_wrapper(decode(encoded)))
            yield pa.record_batch(
                {
                    "host": [host] * len(paths),
                    "path": paths,
                    "node": list(map(encode, nodes)),
                }
            )

    def iter_aligned_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (host, path), partial_nodes in groupby(
            _iter_rows(batches), itemgetter(0, 1)
        ):
            # Merge pairwise, as in a merge sort, to avoid repeatedly copying a node with many children.
            stack = []
            for row_number, (_, _, encoded) in enumerate(partial_nodes, 1):
                stack.append(decode(encoded))
                while len(stack) > row_number.bit_count():
                    stack[-2:] = [align(*stack[-2:])]
            yield host, path, encode(reduce(align, stack))

    def iter_scored_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pending_areas = defaultdict(dict)
        for host, path, encoded in _iter_rows(batches):
            node = decode(encoded)
            parent = path.rpartition(" ")[0]
            area = score_node(node, pending_areas.pop(_child_path_prefix(path), {}))
            for kind, child in area.children.items():
                yield host, None, f"{_child_path_prefix(path)} {kind}", _encode_area(
                    child
                )
            if parent:
                pending_areas[parent][node.kind] = area._replace(
                    children=dict.fromkeys(area.children)
                )
            else:
                yield host, encode(node._replace(body=())), path, _encode_area(area)

    def to_record_batches(
        rows: Iterator[tuple], **types: pa.DataType
    ) -> Iterator[pa.RecordBatch]:
        for batch in batched(rows, NODES_PER_BATCH):
            yield pa.record_batch(list(zip(*batch)), pa.schema(types))

    def align_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            iter_aligned_nodes(batches),
            host=pa.string(),
            path=pa.string(),
            node=pa.binary(),
        )

    def score_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_scored_nodes(batches)
        return to_record_batches(
            rows,
            host=pa.string(),
            wrapper=pa.binary(),
            path=pa.string(),
            area=pa.string(),
        )

    node_schema = "host string, path string, node binary"
    return (
        partials.select("host", "wrapper")
        .mapInArrow(explode_wrappers, node_schema)
        .repartition("host", "path")
        .sortWithinPartitions("host", "path", "node")
        .mapInArrow(align_nodes, node_schema)
        # Sort by path descending so that each node directly follows its descendants.
        .repartition("host")
        .sortWithinPartitions("host", desc("path"))
        .mapInArrow(score_nodes, WRAPPER_SCHEMA)
    )


def _encode_area(area: Area) -> str:
    """Serialize an area as JSON, omitting its children."""
    return json.dumps(
        area._replace(
            tags=sorted(area.tags), template=sorted(area.template), children={}
        )
    )


def _assemble_areas(rows: list[dict[str, str]]) -> Area:
    """Rebuild the area tree from (``path``, ``area``) rows and return its root."""
    areas = {}
    for row in sorted(rows, key=itemgetter("path")):
        decoded = Area(*json.loads(row["area"]))
        area = decoded._replace(
            tags=frozenset(decoded.tags),
            template=frozenset(map(tuple, decoded.template)),
        )
        parent, _, kind = row["path"].rpartition(" ")
        areas[_child_path_prefix(row["path"])] = area
        if parent:
            areas[parent].children[kind] = area
    return areas["html"]


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and article ``text`` for each page, including the headline, one block per line.

    Excludes content outside the article element, the host's template text (except article subheadings), and elements
    whose tag or name marks them as navigation, adverts, notices, forms or comments. Containers that tie for the
    article are all kept. ``wrappers`` from :func:`infer_wrappers` can be reused on a later crawl; by default they are
    inferred from ``pages``. Only ``page_id``, ``url`` and ``html`` are read.

    Null, empty and article-less pages produce empty text, and long or malformed pages are parsed in full. A page with
    a missing or unknown host falls back to its own single-page wrapper. Duplicate rows and rows with a null id each
    produce an output row, and duplicate pages never cause their text to be classified as template text. Empty input
    returns an empty DataFrame.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    with_host = pages.select(
        "page_id",
        "url",
        sanitize_text("html").alias("html"),
        url_host("url").alias("host"),
    )
    sites = wrappers.filter(isnotnull("wrapper")).select(
        "host", "wrapper", isnotnull("path").alias("by_node")
    )
    joined = join_lookup(with_host, sites, ["host"], "page_id", "left")

    def list_paths(htmls: pa.Array) -> dict[str, list]:
        return {
            "paths": [
                [path for path, _ in flatten_wrapper(page_wrapper(html.as_py()))]
                for html in htmls
            ]
        }

    # For wrappers stored as one row per node, join each page only to the areas of the nodes it contains.
    areas = wrappers.filter(isnotnull("path")).select("host", "path", "area")
    if areas.isEmpty():
        joined = joined.withColumn(
            "areas", lit(None).cast("array<struct<path: string, area: string>>")
        )
    else:
        large_host_pages = joined.filter(col("by_node")).withColumn(
            "digest", unhex(sha2("html", 256))
        )
        paths = apply_text_udf(list_paths, "paths array<string>", "html")["paths"]
        page_paths = materialize(
            large_host_pages.select(
                "host", "digest", explode_outer(paths).alias("path")
            )
        )
        matched_areas = join_lookup(page_paths, areas, ["host", "path"], "digest")
        by_page = matched_areas.groupBy("host", "digest").agg(
            collect_set(struct("path", "area")).alias("areas")
        )
        large_host_pages = large_host_pages.join(
            by_page.hint("merge"), ["host", "digest"], "left"
        ).drop("digest")
        joined = joined.filter(~col("by_node").eqNullSafe(True)).unionByName(
            large_host_pages, allowMissingColumns=True
        )

    def extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_site = lru_cache(OPEN_HOSTS)(
            lambda encoded: score_wrapper(decode(encoded))
        )
        for batch in batches:
            texts = []
            for html, encoded, area_rows in _iter_rows(
                [batch.select(["html", "wrapper", "areas"])]
            ):
                page = page_wrapper(html)
                area = (
                    _assemble_areas(area_rows)
                    if area_rows
                    else score_site(encoded) if encoded else score_wrapper(page)
                )
                texts.append(extract_article_text(page, area))
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    schema = with_host.select(
        "page_id", "url", lit(None).cast("string").alias("text")
    ).schema
    return joined.drop("host", "by_node").mapInArrow(extract_articles, schema)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Convert Arrow batches to Python tuples one row at a time, to avoid holding a large batch in memory twice."""
    return (
        tuple(value.as_py() for value in row)
        for batch in batches
        for row in zip(*batch.columns)
    )
