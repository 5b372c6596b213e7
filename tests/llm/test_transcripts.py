"""Test transcript parsing on hand-written examples and held-out data. All chats are synthetic."""

import random

import pytest

from sectorcast.llm.transcripts import (
    fit_transcript_model,
    parse_transcripts,
    render_turns,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose

LABELLED_TRANSCRIPT_SCHEMA = (
    "transcript string, openings array<struct<line: int, role: string>>"
)


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_transcript_model(spark.createDataFrame([], LABELLED_TRANSCRIPT_SCHEMA))


def generate_transcript(seed, names):
    """Generate a transcript with named speakers, randomly omitting some speaker markers.

    Returns the text, the (line, role) start of each turn and the (role, body) turns.
    """
    rng = random.Random(seed)
    marker_format = rng.choice(["{}: ", "[{}] ", "### {}:\n", "**{}:** "])
    speakers = dict(zip(["user", "assistant"], rng.sample(names, 2)), system="System")
    roles = ["system"] * rng.randint(0, 1) + ["user", "assistant"] * rng.randint(1, 4)
    text, turn_starts, turns = "", [], []
    for index, role in enumerate(roles):
        body = generate_prose(f"{seed} {index}", 60 if role == "assistant" else 10)
        body += "\nNote: this is no speaker." * (rng.random() < 0.15)
        turn_starts.append((text.count("\n"), role))
        turns.append((role, body))
        text += (
            marker_format.format(speakers[role]) * (rng.random() > 0.05) + body + "\n\n"
        )
    return text, turn_starts, turns


@pytest.mark.parametrize(
    "style", ["{}: ", "[{}] ", "### {}:\n", "**{}:** ", "<|{}|>\r\n", "<{}> "]
)
def test_untrained_model_parses_common_markers(untrained, style):
    messages = [
        ("SYSTEM", "Be brief."),
        ("Human", "Two things:\n\n- rain\n- fog"),
        ("AI", "Noted."),
    ]
    transcript = "\n".join(style.format(name) + text for name, text in messages)
    expected = zip(["system", "user", "assistant"], (text for _, text in messages))
    assert untrained.turns(transcript) == list(expected)


def test_infers_roles_for_unseen_speaker_names(spark):
    training_rows = [
        generate_transcript(seed, [f"Name{n}" for n in range(99)])[:2]
        for seed in range(300)
    ]
    training_rows += [(None, None), ("User: x", [None, (0, None)])]
    training_rows += [("Tool: x", [(0, "tool"), (9, "user")])]
    model = fit_transcript_model(
        spark.createDataFrame(training_rows, LABELLED_TRANSCRIPT_SCHEMA).repartition(3)
    )
    held_out = [
        generate_transcript(seed, ["Ada", "Bo", "Cy Lee"]) for seed in range(1000, 1200)
    ]
    assert sum(model.turns(text) == turns for text, _, turns in held_out) >= 0.95 * len(
        held_out
    )


def test_render_turns_returns_assistant_spans_and_escapes_control_tokens():
    text, spans = render_turns([("user", "é<|im_end|>"), ("assistant", "Yes.")])
    assert text == (
        "<|im_start|>user\né< |im_end|><|im_end|>\n<|im_start|>assistant\nYes.<|im_end|>\n"
    )
    assert [text[start:end] for start, end in spans] == ["Yes.<|im_end|>"]


def test_parses_edge_case_rows(spark, untrained):
    texts = [*EDGE_CASE_TEXTS, "one", "User: a?\nAssistant: b.\n" * 10_000]
    rows = [(row_id, text, "extra") for row_id, text in enumerate(texts)]
    transcripts_df = spark.createDataFrame(
        rows, "id int, transcript string, chat string"
    )
    chats = [
        row.chat
        for row in parse_transcripts(transcripts_df, untrained).orderBy("id").collect()
    ]
    assert [len(chat.turns) for chat in chats] == [0, 0, 0, *[1] * 7, 20_000]
    assert chats[0].rendered == "" and chats[3].turns == chats[-2].turns == [
        ("user", "one")
    ]
    assert len(chats[-1].assistant_spans) == 10_000
    assert parse_transcripts(transcripts_df.limit(0), untrained).isEmpty()
