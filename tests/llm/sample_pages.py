"""Synthetic web pages for tests: one article rendered in many templates, plus randomly generated pages."""

import random

from tests.llm.samples import prose

TITLE = "Night buses return"
FIRST = "The city brings back its night buses in March, after a break of three years and a long debate in the council."
SECOND_PARAGRAPH = "Eight lines will run every hour from the central station, and a day ticket stays valid until five o'clock."
UNRELATED_PARAGRAPH = "I have waited for this for a long time, and I do hope that they will really be on time for once."
ARTICLE_BLOCKS = [TITLE, FIRST, "Why now?", SECOND_PARAGRAPH]
HEADLINE = f"<h1>{TITLE}</h1>"
LEAD = f"<p>{FIRST}</p>"
REST = f"<p>Why now?</p><p>{SECOND_PARAGRAPH}</p>"
BODY = HEADLINE + LEAD + REST
COMMENTS = (
    f"<div><span>Sam</span><p>{UNRELATED_PARAGRAPH * 9}</p><a href=#reply>Reply</a></div>"
    * 3
)
TEASER = f"<h2><a href=/other>Other news</a></h2><p>{UNRELATED_PARAGRAPH}</p>"
NAV_LINKS = "<ul><li><a href=/>Home</a><li><a href=/news>All the news</a><li><a href=/about>About us</a></ul>"
TEMPLATES = {
    "semantic": f"""<header><h1>The Paper</h1>{NAV_LINKS}</header><main><article>{BODY}<footer>Filed under traffic</footer>
        </article><section id=comments><article><p>{UNRELATED_PARAGRAPH * 9}</p></article></section></main>
        <aside><p>{UNRELATED_PARAGRAPH}</aside>""",
    "classes": f"""<div class=topMenu>{NAV_LINKS}</div><div class="cookie-bar"><p>{UNRELATED_PARAGRAPH}</p></div><div class=post-body>
        {BODY}<div class="ad slot">{UNRELATED_PARAGRAPH}</div></div><div class=comment><p>{UNRELATED_PARAGRAPH}</p></div>""",
    "no hints": f"""<div>{NAV_LINKS}</div><div>We use cookies to make this site better for you.</div><div>{BODY}</div>
        <div><div><b>Sam</b><p>{UNRELATED_PARAGRAPH}</p></div><div><b>Kim</b><p>{UNRELATED_PARAGRAPH}</p></div></div><div>© The Paper</div>""",
    "only divs": f"<div>{NAV_LINKS}</div><div>{BODY.replace('p>', 'div>')}</div><div>© The Paper</div>",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{BODY}<tr><td>All rights reserved.</table>",
    "wrappers": f"<body class=has-sidebar><form><div class=with-sidebar>{NAV_LINKS}<div>{BODY}</div><nav>Top</nav></form>",
    "own header": f"<article><header>{BODY.replace('</h1>', '</h1></header><div>')}</div></article>{NAV_LINKS}",
    "hidden": f"""<title>{UNRELATED_PARAGRAPH}</title><script>write("<p>{UNRELATED_PARAGRAPH}</p>")</script><style>p {{}}</style><article>{BODY}
        <!-- <p>{UNRELATED_PARAGRAPH} --><p hidden>{UNRELATED_PARAGRAPH}<p style="display: none">{UNRELATED_PARAGRAPH}<form><p>{UNRELATED_PARAGRAPH}</form></article>""",
    "compound names": f"""<div class=topnav>{UNRELATED_PARAGRAPH}</div><div id=maincontent>{BODY}<div class=adbox>{UNRELATED_PARAGRAPH}</div>
        <div class=sharebar>Share this</div><div class=commentlist><p>{UNRELATED_PARAGRAPH}</div></div>""",
    "subjects as classes": f"<article class='post tag-social category-ads'>{BODY}</article><div id=comments>{COMMENTS}",
    "form around it": f"<form>{NAV_LINKS}<div class=content>{BODY}</div></form><div class=comments>{COMMENTS}</div>",
    "anchors": f"<article><h1 id=social-buses>{TITLE}</h1>{LEAD}<h2 id=related-work>Why now?</h2><p>{SECOND_PARAGRAPH}",
    "source code": f"<article>{HEADLINE}{LEAD}<pre><span class=comment>Why</span> now?</pre><p>{SECOND_PARAGRAPH}",
    "adverts within": f"<article>{HEADLINE}<p>{FIRST}<span class=ad>Buy</span></p><div>Advertisement</div>{REST}",
    "headed comments": f"{NAV_LINKS}<article>{BODY}<h3>3 Comments</h3><p>{UNRELATED_PARAGRAPH * 9}</p><p>{UNRELATED_PARAGRAPH}</p></article>",
    "comments within": f"{NAV_LINKS}<div>{BODY}<div>{COMMENTS}</div></div>",
    "nested articles": f"<article>{BODY}<article><p>{UNRELATED_PARAGRAPH}</article><article><p>{UNRELATED_PARAGRAPH * 9}</article></article>",
    "longer comments": f"{NAV_LINKS}<div>{HEADLINE}<div>{LEAD}{REST}</div></div><div>{COMMENTS}</div>",
    "longer sidebar": f"<div>{BODY}</div><div><h3>About</h3><p>{UNRELATED_PARAGRAPH * 6}</p>{NAV_LINKS}</div>",
    "longer notice": f"<div><p>We use cookies. {UNRELATED_PARAGRAPH * 6}</p><button>OK</button></div>{NAV_LINKS}<div>{BODY}</div>",
    "longer neighbour": f"<main><article>{BODY}</article><p>{UNRELATED_PARAGRAPH * 9}</p></main>",
    "teasers": f"<main><article class=card>{BODY}</article><article class=card>{TEASER}</article></main>",
    "box of links": f"<article>{BODY}<div><h3>Read more</h3>{NAV_LINKS}</div></article>",
    "site name": f"<div><h1>The Paper</h1>{NAV_LINKS}</div><article>{BODY}</article>",
    "lesser headline": f"<div><h1>The Paper</h1>{NAV_LINKS}</div><div><h2>{TITLE}</h2><div>{LEAD}{REST}</div></div>",
    "linked headline": f"{NAV_LINKS}<article><h1><a href=/this>{TITLE}</a></h1>{LEAD}{REST}</article>",
    "two headers": f"<header><h1>The Paper</h1>{NAV_LINKS}</header><main><header>{HEADLINE}</header>{LEAD}{REST}</main>",
    "summary apart": f"{NAV_LINKS}<div class=a>{HEADLINE}{LEAD}</div><div class=b>{REST}</div>{NAV_LINKS}",
    "cut in two": f"{NAV_LINKS}<div><div>{HEADLINE}{LEAD}</div><div class=ad>{UNRELATED_PARAGRAPH}</div><div>{REST}</div></div>",
    "grid": f"<div class=row>{NAV_LINKS}</div><div class=row>{BODY}</div><div class=row><p>{UNRELATED_PARAGRAPH}<p>© The Paper</div>",
    "line breaks": f"<table><tr><td>{NAV_LINKS}<td>{'<br> <br>'.join(ARTICLE_BLOCKS)}<td>{UNRELATED_PARAGRAPH}</table>",
    "flat": f"<body>{NAV_LINKS}{BODY}<hr><p>© The Paper. All rights reserved.</p></body>",
    "state as a class": f"{NAV_LINKS}<article class='post comments-open'>{BODY.replace('h1>', 'h2>')}</article>",
    "form around a lesser headline": f"<form>{NAV_LINKS}<div>{BODY.replace('h1>', 'h2>')}</div><p>© The Paper</p></form>",
    "unlike parts": f"""{NAV_LINKS}<main><div class=intro>{HEADLINE}{LEAD}</div><div class=hook><p>Why now?</p></div>
        <div class=ending><p>{SECOND_PARAGRAPH}</p></div></main>""",
    "readers' voices": f"{NAV_LINKS}<article>{BODY}<h3>What readers say</h3><div><p>{UNRELATED_PARAGRAPH}</p></div></article>",
}

# Pages where a class, ID or keyword suggests boilerplate, but every heading and paragraph belongs to the article.
_SECTION_IDS = ("social-impact", "market-share", "binary-search")
_SECTIONS = "".join(
    f"<section id={name}><h2>{name.title()}</h2><p>{SECOND_PARAGRAPH}</p></section>"
    for name in _SECTION_IDS
)
_UNEVEN_DIVS = "".join(
    f"<div class={name}>{LEAD * size}</div>"
    for name, size in (("a", 2), ("b", 30), ("c", 2))
)
FULL_ARTICLE_PAGES = {
    "wrapper's name": f"{NAV_LINKS}<div class=content-sidebar-wrap><main><article>{LEAD}{REST}</article></main></div>",
    "wrapped article": f"{NAV_LINKS}<div class=sidebar-left><article>{LEAD}</article><aside>{UNRELATED_PARAGRAPH[:20]}</aside></div>",
    "subjects as ids": f"{NAV_LINKS}<article>{BODY}{_SECTIONS}</article>",
    "a chapter on responses": f"{NAV_LINKS}<article>{BODY}<h2>Responses</h2>{LEAD}{REST}</article>",
    "three unlike parts": f"<nav>{NAV_LINKS}</nav><main>{HEADLINE}{_UNEVEN_DIVS}</main>",
    "live blog": f"{NAV_LINKS}<article>{HEADLINE}{LEAD}{f'<article>{REST}</article>' * 3}</article>",
    "timed entries": f"{NAV_LINKS}<article>{BODY}{f'<article><h2>10:15</h2>{LEAD}</article>' * 3}</article>",
    "recipe": f"<body>{NAV_LINKS}{HEADLINE}{LEAD}<p>Bake the cookies for ten minutes.</p>{REST}</body>",
}

# Maps each component of a random page to its semantic HTML element and its candidate class names.
_PAGE_COMPONENTS = {
    "header": ("header", "header masthead site-header"),
    "menu": ("nav", "menu navbar topnav"),
    "notice": ("dialog", "cookie-notice consent cookiebar"),
    "article": ("article", "post story entry-content"),
    "advert": ("aside", "ad advert adbox"),
    "comments": ("section id=comments", "comments commentlist"),
    "sidebar": ("aside", "sidebar related"),
    "footer": ("footer", "footer site-footer"),
}


def generate_random_page(rng: random.Random, markup: str) -> tuple[str, list[str]]:
    """Return a page and its article blocks. ``markup`` selects semantic ``tags``, class ``names`` or ``opaque`` classes."""

    def render_component(name: str, inner_html: str) -> str:
        element, class_names = _PAGE_COMPONENTS[name]
        if markup == "tags":
            return f"<{element}>{inner_html}</{element.split()[0]}>"
        return f"<div class={rng.choice(class_names.split()) if markup == 'names' else rng.random()}>{inner_html}</div>"

    def maybe_include(html: str) -> str:
        return html * rng.randint(0, 1)

    def make_sentence(max_words: int) -> str:
        return f"{prose(rng, rng.randint(2, max_words))}."

    def make_links() -> str:
        items = [
            f"<a href=/>{prose(rng, rng.randint(1, 5))}</a>"
            for _ in range(rng.randint(3, 8))
        ]
        return rng.choice([" | ".join(items), f"<ul><li>{'<li>'.join(items)}</ul>"])

    title = prose(rng, 6)
    heading_tag = rng.choice(["h1", "h1", "h2"])
    blocks = [
        make_sentence(rng.choice([8, 40, 150]))
        for _ in range(rng.choice([1, 2, 4, 8, 20]))
    ]
    block_templates = ["<p>{}</p>"] * 6 + [
        "<div>{}</div>",
        "<blockquote><p>{}</p></blockquote>",
        "<ul><li>{}</ul>",
    ]
    body = [
        f"<p>{blocks[0]}</p>",
        *(rng.choice(block_templates).format(block) for block in blocks[1:]),
    ]
    body.insert(
        rng.randint(1, len(body)),
        maybe_include(render_component("advert", f"<a href=/>{make_sentence(9)}</a>")),
    )
    comments = (
        f"<div><b>{prose(rng, 2)}</b><p>{make_sentence(80)}</p></div>"
        for _ in range(rng.randint(2, 6))
    )
    columns = [
        render_component(
            "article",
            f"<{heading_tag}>{title}</{heading_tag}>{rng.choice(['{}', '<div>{}</div>']).format(''.join(body))}",
        )
        + maybe_include(render_component("comments", "".join(comments))),
        maybe_include(
            render_component(
                "sidebar",
                f"<h3>{prose(rng, 2)}</h3>{maybe_include(f'<p>{make_sentence(60)}</p>')}{make_links()}",
            )
        ),
    ]
    page = (
        f"<title>{title}{maybe_include(' | The Paper')}</title>",
        maybe_include(
            render_component("notice", f"<p>{make_sentence(40)}</p><button>OK</button>")
        ),
        render_component(
            "header",
            maybe_include("<h1>The Paper</h1>")
            + render_component("menu", make_links()),
        ),
        f"<div>{''.join(rng.sample(columns, 2))}</div>",
        render_component(
            "footer", f"<p>{make_sentence(40)}</p>{maybe_include(make_links())}"
        ),
    )
    return "".join(page), [title, *blocks]
