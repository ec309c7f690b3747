"""Parse HTML into lines of visible text, each with bit flags derived from its markup."""

import re
from collections import Counter
from html.parser import HTMLParser

# Bit flags describing the markup that encloses a line. FURNITURE marks boilerplate.
IN_ARTICLE, PROSE, FURNITURE, LINK = 1, 2, 4, 8
_HIDDEN, _IN_FORM = 16, 32

# HTML tags grouped by their role in a page.
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th caption figcaption".split()
)
_BOILERPLATE_TAGS = set("nav footer aside menu dialog".split())
_LANDMARK_TAGS = set("article main nav".split())
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set("address article body center details div dl fieldset figure".split())
)
_BLOCK_TAGS |= set(
    "form header hgroup html legend main ol section summary table tbody tfoot thead tr ul".split()
)
_HIDDEN_TAGS = set(
    "title script style noscript template svg canvas iframe object audio video".split()
)
_HIDDEN_TAGS |= set("button select textarea".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup
    promo related replies share sharing sidebar social sponsor sponsored subscribe""".split()
)
# Class names that describe a page's layout, state or topic, such as has-sidebar, comments-open or tag-cookies.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?:\S*[-_])?(?:has|with|no|tag|category)[-_]"
    r"|layout[-_]sidebar[-_](?:left|right)$|content[-_]sidebar[-_]wrap|comments[-_](?:open|closed)$"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def extract_html_lines(html: str) -> tuple[list[str], list[int]]:
    """Return the text and flags of each non-empty block, in document order.

    Character references are decoded and whitespace is collapsed to a single space. A `<br>` ends a line.
    """
    parser = _HtmlLineParser()
    parser.feed(_repair_html(html))
    parser.close()
    parser.end_line()
    return parser.lines, parser.marks


def _repair_html(html: str) -> str:
    """Rewrite constructs that break Python's HTML parser so that they parse as they do in browsers.

    Marked sections become comments, numeric character references may have any number of digits, and the
    end of the input closes any unterminated comment, attribute or tag.
    """
    return (
        _NUMERIC_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<! ["))
        + "<!--\"'-->"
    )


class _HtmlLineParser(HTMLParser):
    """HTML parser that tracks a stack of open elements, each with its content flags and enclosing block depth.

    Some frameworks wrap the whole page in a form, so a form counts as boilerplate only until a landmark opens in it.
    """

    def __init__(self):
        super().__init__()
        self.lines: list[str] = []
        self.marks: list[int] = []
        self._stack = [("", 0, 0)]
        self._open = Counter()
        self._pieces: list[str] = []
        self._common_marks = -1
        self._form_holds_page = False

    def handle_starttag(self, tag, attrs):
        self._form_holds_page = self._open["form"] > 0 and (
            self._form_holds_page or tag in _LANDMARK_TAGS
        )
        if tag in _BLOCK_TAGS:
            self.end_line()
            while (
                block_tag := self._stack[self._stack[-1][2]][0]
            ) == "p" or block_tag in _IMPLICIT_END_TAGS.get(tag, ()):
                self.handle_endtag(block_tag)
        elif tag in ("br", "hr"):
            self.end_line()
        if tag not in _VOID_TAGS:
            _, parent_flags, block_depth = self._stack[-1]
            block_depth = len(self._stack) if tag in _BLOCK_TAGS else block_depth
            self._stack.append(
                (
                    tag,
                    _compute_content_flags(tag, dict(attrs), parent_flags),
                    block_depth,
                )
            )
            self._open[tag] += 1

    def handle_endtag(self, tag):
        closed_tag = None if self._open[tag] else tag
        while closed_tag != tag:
            closed_tag = self._stack.pop()[0]
            self._open[closed_tag] -= 1
        if tag in _BLOCK_TAGS:
            self.end_line()

    def handle_data(self, data):
        flags = self._stack[-1][1]
        if flags & _IN_FORM and not self._form_holds_page:
            flags |= FURNITURE
        if not flags & _HIDDEN:
            self._pieces.append(data)
            if not data.isspace():
                self._common_marks &= flags

    def end_line(self):
        if self._pieces:
            if line := " ".join("".join(self._pieces).split()):
                self.lines.append(line)
                self.marks.append(self._common_marks)
            self._pieces, self._common_marks = [], -1


def _compute_content_flags(
    tag: str, attributes: dict[str, str | None], parent_flags: int
) -> int:
    """Return the flags for an element's content, given the flags inherited from its parent."""
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or _DISPLAY_NONE_PATTERN.search(attributes.get("style") or "")
    ):
        return parent_flags | _HIDDEN
    if (
        tag == "main"
        or attributes.get("role") == "main"
        or attributes.get("itemprop") == "articleBody"
    ):
        return parent_flags & ~FURNITURE | IN_ARTICLE
    if (
        tag in _BOILERPLATE_TAGS
        or tag not in ("html", "body")
        and _has_boilerplate_name(tag, attributes, parent_flags)
    ):
        return parent_flags | FURNITURE
    if tag == "form":
        return parent_flags | (FURNITURE if parent_flags & _IN_FORM else _IN_FORM)
    if tag == "article":
        return parent_flags | IN_ARTICLE
    if tag == "a" and "href" in attributes:
        return parent_flags | LINK
    return parent_flags | PROSE if tag in _PROSE_TAGS else parent_flags


def _has_boilerplate_name(
    tag: str, attributes: dict[str, str | None], parent_flags: int
) -> bool:
    """Check class, id and role for boilerplate words. Headers also count, except an article's, which holds the headline."""
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).split()
    words = {
        word.lower()
        for name in names
        if not _MODIFIER_NAME_PATTERN.match(name)
        for word in _NAME_WORD_PATTERN.findall(name)
    }
    return (
        bool(words & _BOILERPLATE_WORDS)
        or (tag == "header" or "header" in words)
        and not parent_flags & IN_ARTICLE
    )
