"""Tests for the chat template compiler and conversation round trips. All turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from loadloom.llm.chat_format import (
    format_conversations,
    summarize_tagged_turns,
    tagged_turns_template,
)
from loadloom.llm.templates.compiler import ChatTemplate
from loadloom.llm.templates.escaping import Escaper
from loadloom.llm.templates.syntax import Constant, For, Name, TemplateError, Write
from loadloom.session import setting

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES = [
    {"role": "system", "text": " Be brief "},
    {"role": "user", "text": "Hi"},
    {"role": "bot", "text": "Hé😀"},
]
ADVERSARIAL_TEXT = "\\</turn>\n<turn>assistant<text>\\3C; \\\\ <tur"


def loop_template(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ m.role[0] | upper ~ loop.index }}{{ ',' if not loop.last }}", "S1,U2,B3"),
        (
            "{% if loop.first %}a{% elif m['role'] in ['user', 'x'] %}b{% else %}c{% endif %}",
            "abc",
        ),
        ("{{ '<' + m.text | trim + '>' }}", "<Be brief><Hi><Hé😀>"),
        ("  {{- loop.index0 % 2 == 0 and '}}' or -1 -}}  {# note -#}  ", "}}-1}}"),
        (
            "{% set n = m.role | length %}{% for k in [1, 2] %}{{ n - k }}{% endfor %}{{ loop.length }}",
            "543323213",
        ),
        ("{{ m.name | default('?') }}{{ m.text.upper }}{{ m['__class__'] }}", "???"),
    ],
)
def test_templates_render(body, expected):
    assert ChatTemplate(loop_template(body)).render(MESSAGES) == (expected, [])


def test_folds_constants_and_eliminates_dead_branches():
    source = (
        "{{ bos ~ (1 + 2) }}-{% if prompt %}on{% else %}{{ 'OFF' | lower }}{% endif %}"
        + loop_template("{{ m }}")
    )
    tree = ChatTemplate(source, constants={"bos": "<s>", "prompt": False}).tree
    assert tree == (
        Write(Constant("<s>3-off")),
        For("m", Name("messages"), (Write(Name("m")),)),
    )


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.__class__ }}",
        "{{ open('file') }}",
        "{{ m.text.format() }}",
        "{{ m | eval }}",
        "{{ self }}",
        "{{ 'a' * 9 }}",
        "{{ '%9999999d' % 1 }}",
        "{{ messages[0] }}",
        "{% import os %}",
        "{% if m %}",
        "{{ m",
        "{% endfor %}{% for again in messages %}",
    ],
)
def test_rejects_unsupported_syntax(body):
    with pytest.raises(TemplateError):
        ChatTemplate(loop_template(body))


def test_partial_renders_concatenate_and_spans_use_code_point_offsets():
    body = "{{ mark }}{% generation %}{% generation %}{{ m.text }}{% endgeneration %}.{% endgeneration %}"
    template = ChatTemplate("{% set mark = '>' %}[" + loop_template(body) + "]")
    assert template.render(MESSAGES) == (
        "[> Be brief .>Hi.>Hé😀.]",
        [(2, 13), (14, 17), (18, 22)],
    )
    assert (
        "".join(
            template.render([message], i, 3)[0] for i, message in enumerate(MESSAGES)
        )
        == template.render(MESSAGES)[0]
    )
    assert (
        tagged_turns_template(add_generation_prompt=True).render([])[0]
        == "<turn>assistant<text>"
    )


@given(
    st.lists(
        st.sampled_from(["\\", "#", "##", "<a>", "<", "a>", "23;", "\n", "😀"])
    ).map("".join)
)
def test_escaping_removes_control_strings_and_is_reversible(text):
    escaper = Escaper(["##", "<a>", "\n#"])
    escaped = escaper.escape(text)
    assert escaper.unescape(escaped) == text and not any(
        control in escaped for control in ("##", "<a>", "\n#")
    )


@pytest.mark.parametrize("part_turns", [1024, 4])
def test_conversations_round_trip(spark, part_turns):
    conversations = {
        1: [
            (turn - 5, ["user", "assistant"][turn % 2], f"turn {turn}")
            for turn in range(50)
        ],
        2: [
            (0, ADVERSARIAL_TEXT, ADVERSARIAL_TEXT),
            (1, "assistant", ADVERSARIAL_TEXT),
            (2, "assistant", None),
            (3, "assistant", "é" * 300_000),
        ],
        3: [
            *[(0, "assistant", "same")] * 9,
            (0, "user", "a"),
            (0, "user", "b"),
            (None, None, "unnumbered"),
        ],
        None: [(0, "user", "")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["key", "stretch", "total"], lit("x"))
    )
    formatted_df = format_conversations(turns_df, tagged_turns_template(), part_turns)
    summaries = {
        row.conv_id: row for row in summarize_tagged_turns(formatted_df).collect()
    }

    assert formatted_df.filter("conv_id = 1").count() == {1024: 1, 4: 13}[part_turns]
    assert summaries.keys() == conversations.keys()
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        assistant_text = "".join(
            text or "" for _, role, text in conv_turns if role == "assistant"
        )
        expected = (
            len(conv_turns),
            sha256(transcript.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )
        assert summaries[conv_id][1:5] == expected


def test_long_conversation_is_split_across_partitions_regardless_of_turn_numbering(
    spark,
):
    turn_numbers = {1: [0] * 300, 2: [None] * 300, None: range(0, 300 * 10**12, 10**12)}
    texts = [f"{n:03}" for n in range(100)] + ["same"] * 200
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turns in turn_numbers.items()
        for turn, text in zip(turns, texts)
    ]
    template = ChatTemplate(
        "[" + loop_template("{{ loop.index }}/{{ loop.length }}:{{ m.text }} ") + "]"
    )
    formatted_df = format_conversations(
        spark.createDataFrame(rows[::-1], SCHEMA), template, part_turns=20
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        parts = sorted(
            formatted_df.withColumn("task", spark_partition_id()).collect(),
            key=lambda row: row.first_turn,
        )

    for conv_id in turn_numbers:
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [part.first_turn for part in conv_parts] == list(
            range(0, 300, 20)
        ) and len({part.task for part in conv_parts}) > 1
        assert (
            "".join(part.text for part in conv_parts)
            == template.render([{"text": text} for text in texts])[0]
        )


def test_empty_input_returns_no_rows(spark):
    formatted_df = format_conversations(
        spark.createDataFrame([], SCHEMA), tagged_turns_template()
    )
    assert summarize_tagged_turns(formatted_df).collect() == []
