"""How a task sends one request: at a bounded rate, with retries, and without leaking the access key."""

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from gridpanel.functions.dates import to_naive_utc

TIMEOUT_SECONDS = 30


class Request(NamedTuple):
    url: str
    parameters: dict
    headers: dict


class Response(NamedTuple):
    """What is landed of one attempt. Without an answer there is an ``error`` and no status or body."""

    fetched_at: datetime
    status: int | None
    error: str | None
    body: str | None


def http_get(request: Request) -> tuple[int, str]:
    """Send a request over HTTP; return the status and the body."""
    address = f"{request.url}?{urllib.parse.urlencode(request.parameters, doseq=True)}"
    prepared = urllib.request.Request(address, headers=request.headers)
    try:
        answer = urllib.request.urlopen(prepared, timeout=TIMEOUT_SECONDS)
    except urllib.error.HTTPError as refusal:
        answer = refusal
    with answer:
        return answer.status, answer.read().decode(errors="replace")


@dataclass(frozen=True)
class Client:
    """Access to one feed.

    Requests go out over ``connections`` tasks and, all tasks taken together, ``interval`` seconds apart. One
    that gets no answer, is throttled or meets a server error is tried up to ``attempts`` times in all, after
    waiting ``backoff`` seconds and then twice as long each time.
    """

    access_key: str = field(repr=False)
    send: Callable[[Request], tuple[int, str]] = http_get
    connections: int = 4
    interval: float = 0.2
    attempts: int = 3
    backoff: float = 2.0

    def responses(self, request: Request, connection: int) -> Iterator[Response]:
        """The response to each attempt at a request, sent over the given one of the connections."""
        for attempt in range(self.attempts):
            time.sleep(self.backoff * 2 ** (attempt - 1) if attempt else 0)
            self._await_turn(connection)
            try:
                status, body = self.send(request)
            except Exception as error:
                yield Response(
                    to_naive_utc(),
                    None,
                    self._scrubbed(f"{type(error).__name__}: {error}"),
                    None,
                )
                continue
            yield Response(to_naive_utc(), status, None, self._scrubbed(body))
            if status != 429 and status < 500:
                return

    def _await_turn(self, connection: int) -> None:
        """Wait for this connection's slot. Connections take turns by the clock, which needs no coordination."""
        if self.interval > 0:
            time.sleep(
                (connection * self.interval - time.time())
                % (self.connections * self.interval)
            )

    def _scrubbed(self, text: str) -> str:
        """Feeds echo the request, and errors quote its address, key included."""
        for spelling in {self.access_key, urllib.parse.quote_plus(self.access_key)} - {
            ""
        }:
            text = text.replace(spelling, "[access key]")
        return text
