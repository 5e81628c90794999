"""Small labelled table of page blocks for the content classifier.

The pages are invented. Each comes with one mark per text block, in page order:
True for content, False for anything else.
"""

_LONG = (
    "The river had risen overnight and by morning the lower road was under water, so the school stayed shut and the"
    " ferry ran every hour until the wind turned in the late afternoon."
)
_MEDIUM = "Nobody in the village could remember a spring as wet as this one."

EXAMPLES: list[tuple[str, list[bool]]] = [
    (
        f"<body><nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav><div class=ad>Buy two lamps,"
        f" pay for one. Only this week.</div><article><h1>High water</h1><p>{_LONG}</p><p>So it was.</p><p>{_MEDIUM}</p>"
        f"<p>Then it stopped.</p></article><footer>&copy; The Valley Paper. All rights reserved.</footer></body>",
        [False, False, False, True, True, True, True, True, False],
    ),
    (
        f"<div id=header>The Valley Paper</div><main><h1>Bridge reopens</h1><p>Yes.</p><p>{_MEDIUM} <a href=/b>See the"
        f" map</a>.</p><ul><li>Cars from noon</li><li>Lorries from Friday</li></ul></main><aside><h3>Most read</h3>"
        f"<p>{_MEDIUM}</p></aside><section class=comments><p>{_LONG}</p><p>First!</p></section>",
        [False, True, True, True, True, True, False, False, False, False],
    ),
    (
        f"<div><a href=/>Home</a> <a href=/shop>Shop</a> <a href=/help>Help</a></div><div><h2>How we dry apples</h2>"
        f"<p>{_LONG}</p><p>{_LONG}</p><p>{_MEDIUM}</p></div><div><a href=/1>Older posts</a></div><div>Contact</div>",
        [False, True, True, True, True, False, False],
    ),
    (
        f"<div><a href=/a>Sign in</a></div><div>Menu</div><div><p>{_LONG} {_LONG}</p><p>{_MEDIUM} {_MEDIUM}</p></div>"
        f"<div><a href=/x>Terms of use</a> <a href=/y>Privacy</a></div><div>Updated daily</div>",
        [False, False, True, True, False, False],
    ),
    (
        f"<div class='cookie-notice'>{_MEDIUM}</div><article><p>Short.</p><p>Very short.</p><p>{_LONG} {_LONG}</p>"
        f"<p><a href=/s>The whole report is a link of its own</a></p></article><form><p>Write to us about {_MEDIUM}</p>"
        f"</form><div class=sidebar><p>{_LONG}</p></div>",
        [False, True, True, True, True, False, False],
    ),
    (
        f"<div>{_LONG}</div><div>{_LONG}</div><div>{_MEDIUM}</div><div><a href=/n>Next page</a></div>",
        [True, True, True, False],
    ),
    (
        f"<nav><a href=/>Home</a> <a href=/n>News</a></nav><article><h1>Floods</h1><p>Again.</p><p><a href=/t>Timeline"
        f"</a></p><p>{_MEDIUM}</p><p>Sources:</p><p><a href=/r>River office</a></p></article><footer><a href=/c>Contact"
        f"</a></footer>",
        [False, True, True, True, True, True, True, False],
    ),
    (  # no names at all: links and neighbours tell
        f"<div><a href=/1>Two bridges closed after the storm</a> <a href=/2>Harbour wall to be raised by a metre</a></div>"
        f"<div><h1>Ferry returns</h1></div><div>{_LONG}</div><div>It rained.</div><div>{_LONG} <a href=/m>Map</a></div>"
        f"<div>It stopped.</div><div>{_MEDIUM}</div><div><a href=/3>What the river did to the lower town in one night</a>"
        f"</div><div>Share</div><div><a href=/4>Older stories from the valley and the hills around it</a></div>",
        [False, True, True, True, True, True, True, False, False, False],
    ),
    (
        f"<div><a href=/s>Subscribe to the paper for less than a loaf of bread a week</a></div><div>Top stories</div><div>"
        f"<a href=/5>Mayor opens the new market hall beside the old mill</a></div><div>{_MEDIUM}</div><div>Nobody minded."
        f"</div><div>{_LONG}</div><div><a href=/6>More about the weather in the valley this spring</a></div>"
        f"<div>Follow us</div><div><a href=/7>Terms</a></div>",
        [False, False, False, True, True, True, False, False, False],
    ),
    (f"<p>{_LONG}</p>", [True]),
    (f"<h1>Low water</h1><p>{_LONG} {_LONG}</p>", [True, True]),
    (f"<p>{_LONG} {_MEDIUM}</p><p>{_MEDIUM}</p>", [True, True]),
    (f"<nav><a href=/>Home</a></nav><article><h1>Night sky</h1><p>{_LONG}</p></article>", [False, True, True]),
    (f"<nav><a href=/>Home</a></nav><main><h1>A boat</h1><p>{_MEDIUM}</p></main>", [False, True, True]),
]
