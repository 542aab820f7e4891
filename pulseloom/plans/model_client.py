"""Executor-side client for sending prompts to a language model.

This module does not depend on the rest of the library, so it can be serialized with the tasks.
"""

import json
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa

LanguageModel = Callable[[str], str]


@dataclass(frozen=True)
class HttpModel:
    """Client for a server that accepts ``{model, prompt, stream}`` and returns ``{response}``."""

    url: str
    name: str
    timeout_s: float = 300.0
    attempts: int = 3
    first_pause_s: float = 1.0

    def __call__(self, prompt: str) -> str:
        for attempt in range(self.attempts - 1):
            try:
                return self._post(prompt)
            except OSError:
                time.sleep(self.first_pause_s * 2**attempt)
        return self._post(prompt)

    def _post(self, prompt: str) -> str:
        body = json.dumps(
            {"model": self.name, "prompt": prompt, "stream": False}
        ).encode()
        request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=self.timeout_s) as http_response:
            return json.load(http_response).get("response") or ""


def answer_batches(
    model: LanguageModel, at_once: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``response`` or ``failure`` to each prompt, making up to ``at_once`` concurrent calls.

    A failed call must not fail the task, because a task retry would resend all its other prompts.
    """

    def call_model(prompt: str) -> tuple[str | None, str | None]:
        try:
            return model(prompt), None
        except Exception as exc:
            return None, repr(exc)

    with ThreadPoolExecutor(at_once) as pool:
        for batch in batches:
            results = list(pool.map(call_model, batch["prompt"].to_pylist()))
            responses = pa.array([response for response, _ in results], pa.string())
            failures = pa.array([failure for _, failure in results], pa.string())
            yield batch.append_column("response", responses).append_column(
                "failure", failures
            )
