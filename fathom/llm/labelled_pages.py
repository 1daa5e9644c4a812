"""Small web pages whose parts are labelled, from which the main-text classifier learns.

A page is a list of parts ``(html, is_main)``. ``{n}`` stands for ``n`` words; only the number of words
matters to the classifier. The layouts cover pages with semantic elements, pages whose class names tell
what a part is, and pages of bare ``div`` and ``table`` elements.
"""

from __future__ import annotations

import re

_LINKS = "".join("<li><a href='/x'>{%d}</a></li>" % n for n in (1, 2, 1, 3, 1))
_TEASERS = "".join("<div><a href='/x'>{%d}</a></div>" % n for n in (7, 12, 9))

LAYOUTS = [
    # Semantic elements, with articles of very short and of long paragraphs.
    [(f"<header>{{4}}</header><nav><ul>{_LINKS}</ul></nav><aside><p>{{30}}</p></aside>", False),
     ("<article><h1>{8}</h1><p>{60}</p><p>{3}</p><p>{25}</p></article>", True),
     ("<footer>{12} <a href='/x'>{2}</a></footer>", False)],
    [(f"<nav>{_LINKS}</nav><div class='ad'>{{14}}</div>", False),
     ("<article><h1>{5}</h1><p>{4}</p></article>", True),
     ("<footer>{16}</footer>", False)],
    [("<div class='cookie-notice'>{45}</div>", False),
     ("<main><p>{2}</p><p><a href='/x'>{5}</a></p><ul><li>{3}</li><li>{90}</li></ul></main>", True),
     ("<section id='comments'><p>{55}</p><p>{4}</p><p>{22}</p></section><footer><p>{70}</p></footer>", False)],
    [("<nav><p>{35}</p></nav><form><p>{18}</p></form>", False),
     ("<main><h2>{6}</h2><p>{1}</p><p>{40}</p><p><a href='/x'>{12}</a></p></main>", True),
     ("<div class='sponsored'><p>{95}</p><p>{1}</p></div>", False)],
    # Class names.
    [(f"<div id='menu'>{_LINKS}</div><div class='sidebar'><p>{{28}}</p>{_TEASERS}</div>", False),
     ("<div class='post-content'><h1>{7}</h1><p>{50}</p><p>{9}</p><p>{33}</p><p>{2}</p></div>", True),
     ("<div class='comments'><p>{40}</p><p>{8}</p></div>", False)],
    # No hints: only lengths and links tell the parts apart.
    [(f"<div><ul>{_LINKS}</ul></div>", False),
     ("<div><h1>{7}</h1><p>{48}</p><p>{31}</p><p>{12}</p><p>{64}</p></div>", True),
     (f"{_TEASERS}<div>{{4}} <a href='/x'>{{2}}</a></div><div>{{5}}</div>", False)],
    [(f"<table><tr><td>{_TEASERS}</td><td>", False),
     ("<h2>{9}</h2>{75}<p>{22}</p><p>{41}</p>", True),
     (f"</td></tr></table><div>{_LINKS}</div><div>{{3}}</div>", False)],
    [("<div><a href='/x'>{2}</a> | <a href='/x'>{1}</a> | <a href='/x'>{2}</a></div><div>{3}</div>", False),
     ("<div><div>{10}</div><div>{38}</div><div>{27} <a href='/x'>{3}</a> {20}</div><div>{18}</div></div>", True),
     ("<div><a href='/x'>{14}</a></div><div><a href='/x'>{11}</a></div><div>{6}</div>", False)],
    [(f"<div>{_LINKS}</div>", False),
     ("<div><p>{62}</p><p>{29}</p><p>{44}</p></div>", True),
     (f"<div>{_TEASERS}</div><div>{{8}}</div>", False)],
    [("<div>{2}</div><div><a href='/x'>{3}</a></div>", False),
     ("<div>{52}</div><div>{35} <a href='/x'>{2}</a></div><div>{70}</div>", True),
     ("<div><a href='/x'>{9}</a></div><div>{7} <a href='/x'>{3}</a></div>", False)],
]


def labelled_pages() -> list[list[tuple[str, bool]]]:
    """The layouts with words in place of their numbers."""
    return [[(re.sub(r"\{(\d+)\}", lambda m: " ".join(["word"] * int(m[1])), html), is_main) for html, is_main in page]
            for page in LAYOUTS]
