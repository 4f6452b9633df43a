"""Column expressions that extract hosts, paths and visible text from web pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
FIRST_FOLDER = r"^[^/]*//[^/?#]*/([^/?#]+)/"

# HTML elements whose content is not rendered, and elements that start a new line.
HIDDEN_ELEMENTS = "script|style|title|noscript|template"
BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p"
    "|pre|section|table|td|th|tr|ul"
)
# An unclosed comment or hidden element extends to the end of the page, as it does in a browser.
LINE_BREAKING_MARKUP = rf"(?is)<(?:/?(?:{BLOCK_ELEMENTS})\b[^<>]*+>|!--.*?(?:-->|\z)|({HIDDEN_ELEMENTS})\b.*?(?:</\1\s*>|\z))"
OTHER_MARKUP = r"<[A-Za-z/!?][^<>]*+>"

# Common HTML character references. The ampersand is replaced last to avoid double unescaping.
CHARACTER_REFERENCES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&#39;": "'",
    "&#x27;": "'",
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def extract_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host, without user info or port. Returns null if the URL is null or has no host."""
    return F.nullif(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(""))


def extract_section(url: Column | str) -> Column:
    """Extract the first directory of a URL's path, or an empty string for a top-level page."""
    return F.regexp_extract(url, FIRST_FOLDER, 1)


def extract_visible_text(html: Column | str) -> Column:
    """Extract a page's visible text, with one trimmed line per block and no blank lines."""
    text = F.regexp_replace(
        F.regexp_replace(html, LINE_BREAKING_MARKUP, "\n"), OTHER_MARKUP, ""
    )
    lines = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(_unescape_html(line), F.lit(" \t\r"))
    )
    return F.array_join(F.array_remove(lines, ""), "\n")


def _unescape_html(line: Column) -> Column:
    unescaped = line
    for reference, character in CHARACTER_REFERENCES.items():
        unescaped = F.replace(unescaped, F.lit(reference), F.lit(character))
    return F.when(line.contains("&"), unescaped).otherwise(line)


def pages_to_documents(pages: DataFrame) -> DataFrame:
    """Convert crawled pages to documents with `doc_id`, `host`, `section` and `text`."""
    return pages.select(
        F.col("page_id").alias("doc_id"),
        extract_host("url").alias("host"),
        extract_section("url").alias("section"),
        extract_visible_text("html").alias("text"),
    )
