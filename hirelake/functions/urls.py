"""URL functions shared by all job boards."""


def strip_query(url: str) -> str:
    """Strip a URL's query string: everything from the first ``?`` onward."""
    return f"substring_index({url}, '?', 1)"


def last_segment(url: str) -> str:
    """Return the segment after a URL's last slash, ignoring trailing slashes."""
    return f"substring_index(trim(TRAILING '/' FROM {url}), '/', -1)"


def query_value(text: str) -> str:
    """URL-encode a query value. Unlike ``url_encode``, this keeps ``~`` and escapes ``*``."""
    return f"replace(replace(url_encode({text}), '*', '%2A'), '%7E', '~')"
