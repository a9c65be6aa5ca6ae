"""Minimal language model interface. The library does not bundle a model or a client."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from tableferry.errors import ModelResponseError
from tableferry.functions.text import WHITESPACE

# Takes a prompt and returns the response. Wrap any hosted or local model in a function with this signature.
LanguageModel = Callable[[str], str]


def make_replay_model(responses: Sequence[str | None]) -> LanguageModel:
    """Create a stub model that replays responses in order. A call fails if the response is None or none remain."""
    response_iter = iter(responses)

    def model(prompt: str) -> str:
        if (response := next(response_iter, None)) is None:
            raise ConnectionError("no reply was recorded")
        return response

    return model


def request_json(
    model: LanguageModel, task: str, context: Mapping[str, Any], strict: bool = False
) -> dict[str, Any]:
    """Send a task and its context, and return the response's JSON object. If ``strict``, reject surrounding text.

    The context may include sample rows, so only use a model that is allowed to access the data.
    """
    try:
        response = model(
            f"{task}\n\n{json.dumps(context, indent=1, ensure_ascii=False, default=str)}"
        )
    except Exception as error:
        raise ModelResponseError(f"the model could not be asked: {error}") from error
    try:
        start = response.index("{")
        content, end = json.JSONDecoder(
            parse_constant=_reject_json_constant
        ).raw_decode(response, start)
    except (ValueError, RecursionError) as error:
        raise ModelResponseError("the model's reply holds no JSON object") from error
    if strict and (response[:start] + response[end:]).strip(WHITESPACE):
        raise ModelResponseError("the model's reply is not just one JSON object")
    return content


def _reject_json_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")
