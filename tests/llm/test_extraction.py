import math
import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.llm import queries
from shoplake.llm.extraction.crf import ChainModel, NegativeLogLikelihood
from shoplake.llm.extraction.dom import Page
from shoplake.llm.extraction.features import build_observations
from shoplake.llm.extraction.main_text import extract_main_text, fit_extractor
from shoplake.llm.extraction.names import build_contexts
from shoplake.llm.extraction.outline import Outline
from tests.llm.corpora import as_multiset, frame, prose

LABELLED_SCHEMA = "html string, main_text string"
HTML_FRAGMENTS = "< > </ <p> </p> <a </a> <b> </b> <div> </div> <li> <td> <h1> <h2> <main> = ' x & <!-- -->".split()
BOILERPLATE_TEMPLATES = [
    "<nav><a href=/>{}</a></nav>",
    "<div class=ad>{}</div>",
    "<aside><p>{}</p></aside>",
    "<footer>{}</footer>",
    "<div id=comments><p>{}</p></div>",
    "<div class=zzz><p>{}</p></div>",
]


def labelled_page(seed):
    """Generate a synthetic (html, main_text) pair. Only the labels identify the class zzz as boilerplate."""
    rng = random.Random(seed)

    def make_boilerplate(max_blocks):
        templates = rng.sample(BOILERPLATE_TEMPLATES, rng.randint(0, max_blocks))
        return "".join(
            template.format(prose(rng.random(), rng.randint(1, 40)))
            for template in templates
        )

    lines = [
        prose(rng.random(), rng.choice([1, 5, 40, 200]))
        for _ in range(rng.randint(1, 6))
    ]
    article = "".join(f"<p>{line}</p>{make_boilerplate(1)}" for line in lines)
    return (
        f"<body>{make_boilerplate(3)}<article>{article}</article>{make_boilerplate(3)}",
        "\n".join(lines),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(
        frame(spark, [*map(labelled_page, range(400)), (None, None)], LABELLED_SCHEMA),
        max_pages=300,
    )


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p><b>one<br>two<p> three\n\t<i>f</i>our&nbsp;", ["one two", "three four"]),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style>x<!-- <p>c -->y',
            ["xy"],
        ),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; &am 1 < 2",
            ["<p> &amp; ééé &am 1 < 2"],
        ),
        (
            "<a title='>' href=/x/>link</a><div hidden>a</div><p style='display: none'>b<p>c",
            ["link", "c"],
        ),
        (
            "<UL><LI>a<ul><li>b</ul><li>c</UL><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        (
            "a<svg/>b<svg><text>c</text></svg><button>d</button></div></p>e<hr>f<p class='cut",
            ["ab", "e", "f"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A�"]),
        ("<div>" * 50_000 + "deep" + "<script>never closed", ["deep"]),
    ],
    ids=range(8),
)
def test_parses_leaf_blocks(source, blocks):
    page = Page(source)
    assert [block.text for block in page.blocks] == blocks and len(
        build_observations(page)
    ) == len(blocks)


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_malformed_html(fragments):
    page = Page("".join(fragments))
    assert len(build_observations(page)) == len(page.blocks)


def test_detects_headline_and_comment_threads_without_class_or_id():
    story = prose("story", 200)
    comment = prose("remark", 20)
    comments = f"<div><b>ana 3</b><p>{comment}</div>" * 2
    page = Page(
        f"<div><h1>Site</h1><a href=/>Home</a></div><div><h1>News</h1><p>{story}</div><div>{comments}</div>"
    )
    outline = Outline(page)
    threads = outline.threads()
    routes = outline.routes(outline.headline())
    assert page.blocks[outline.first[outline.headline()]].text == "News"
    assert [block.text for block in page.blocks if block.element in threads] == [
        "ana 3",
        comment,
    ] * 2
    assert [routes[block.element.box] for block in page.blocks] == [(1, 1)] * 2 + [
        (0, 0)
    ] * 2 + [(1, 2)] * 4


@pytest.mark.parametrize(
    "source, part, hint",
    [
        (
            "<h1>News</h1><p>Long story</p><div class='box sidebar'>x</div>",
            "sidebar",
            None,
        ),
        (
            "<article class='post category-social'>x</article>",
            "article",
            ("extras", "compound"),
        ),
        ("<div class=sidebar><h2>News</h2><p>x</p></div>", "", ("sidebar", "frame")),
        (
            "<h1>News</h1><p>Long story</p><section id=legal><h2>Law</h2>x</section>",
            "",
            ("footer", "chapter"),
        ),
    ],
)
def test_misleading_class_or_id_is_downgraded_to_hint(source, part, hint):
    page = Page(source)
    context = build_contexts(Outline(page))[page.blocks[-1].element]
    assert (context.inner, context.hint and context.hint[:2]) == (part, hint)


def test_detects_cue_words_regardless_of_block_length():
    for n_words in (1, 5000):
        ((_, features),) = build_observations(Page(f"{prose(1, n_words)} Subscribe"))
        assert "cue:subscribe" in features


def test_likelihood_gradient_and_viterbi_match_brute_force():
    rng = random.Random(1)
    chains = [
        [(rng.choice("rs"), rng.sample("abcde", 2)) for _ in range(n)]
        for n in (1, 3, 7, 7)
    ]
    examples = [(chain, [rng.randrange(2) for _ in chain]) for chain in chains]
    objective = NegativeLogLikelihood(examples, l2=0.0)
    params = np.random.default_rng(1).normal(size=objective.n_parameters)
    weights, transitions = (part.tolist() for part in objective.split(params))
    chain_model = ChainModel(
        dict(zip(objective.features, weights)),
        dict(zip(objective.relations, transitions)),
    )

    def score(chain, labels):
        return sum(
            chain_model.transitions[relation][prev_label][label]
            + label * sum(map(chain_model.weights.get, features))
            for (relation, features), prev_label, label in zip(
                chain, [0, *labels], labels
            )
        )

    expected = 0.0
    for chain, labels in examples:
        scores = {
            labelling: score(chain, labelling)
            for labelling in product([0, 1], repeat=len(chain))
        }
        expected += math.log(sum(map(math.exp, scores.values()))) - score(chain, labels)
        assert tuple(chain_model.decode(chain)) == max(scores, key=scores.get)
    loss, gradient = objective(params)
    assert loss == pytest.approx(expected)
    numerical_gradient = [
        (objective(params + 1e-6 * step)[0] - loss) / 1e-6
        for step in np.eye(len(params))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_exact_match_rate_on_held_out_pages(spark, model):
    rows = extract_main_text(
        frame(spark, [*map(labelled_page, range(1000, 1300))], LABELLED_SCHEMA), model
    ).collect()
    assert sum(row.text == row.main_text for row in rows) >= 0.98 * 300
    assert all(row.n_chars == len(row.text) for row in rows)
    assert "zzz" in model.names and "article" not in model.names


def test_saved_model_extracts_unseen_page(spark, tmp_path):
    frame(spark, [*map(labelled_page, range(200))], LABELLED_SCHEMA).write.parquet(
        f"{tmp_path}/labelled_pages.parquet"
    )
    source, expected = labelled_page(1000)
    pages = frame(spark, [(1, None, source)], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    n_pages, n_exact = queries.train_extractor(
        spark, tmp_path, f"{tmp_path}/model.json"
    ).first()
    assert n_pages == 200 and n_exact > 190
    assert queries.page_texts(spark, tmp_path, f"{tmp_path}/model.json").first() == (
        1,
        None,
        expected,
        len(expected),
    )


def test_handles_edge_case_pages(spark, model):
    lines = [prose(i, 40) for i in range(5000)]
    long_page = (
        "<body><nav><a href=/>Home</a></nav><article><p>" + "<p>".join(lines),
        "\n".join(lines),
    )
    pages = [
        (None, ""),
        ("", ""),
        ("<script>x</script>", ""),
        labelled_page(1),
        labelled_page(1),
        long_page,
    ]
    name_collision_df = frame(spark, pages, LABELLED_SCHEMA).withColumns(
        {"text": F.lit(1), "n_chars": F.lit("")}
    )
    extracted = extract_main_text(name_collision_df, model)
    assert as_multiset(extracted.select("text", "n_chars").collect()) == as_multiset(
        (text, len(text)) for _, text in pages
    )
    assert extract_main_text(frame(spark, [], LABELLED_SCHEMA), model).collect() == []
    with pytest.raises(ValueError):
        fit_extractor(frame(spark, [], LABELLED_SCHEMA))
