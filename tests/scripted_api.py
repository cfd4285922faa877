"""A mock ``requests`` transport adapter for testing API fetches without a network or server."""

import json
import sys
from io import BytesIO

import requests
from pyspark import cloudpickle

BASE_URL = "https://api.example/v1"
TIMEOUT = "timeout"


def make_response(body=None, status=200, **headers):
    return (
        status,
        json.dumps(body),
        {name.replace("_", "-"): value for name, value in headers.items()},
    )


class ScriptedApi(requests.adapters.BaseAdapter):
    """Adapter that returns each URL's mock responses in order, then repeats the last. Unknown URLs return 404."""

    def __init__(self, responses_by_url):
        super().__init__()
        self.script = {
            url if "://" in url else BASE_URL + url: list(responses)
            for url, responses in responses_by_url.items()
        }
        self.requests = []

    def session(self):
        session = requests.Session()
        session.trust_env = False
        for scheme in ("http://", "https://"):
            session.mount(scheme, self)
        return session

    def send(self, request, timeout=None, **_):
        request.timeout = timeout
        self.requests.append(request)
        responses = self.script.get(request.url, [make_response(status=404)])
        mock_response = responses.pop(0) if len(responses) > 1 else responses[0]
        if mock_response == TIMEOUT:
            raise requests.Timeout
        response = requests.Response()
        response.status_code, body, headers = mock_response
        response.headers.update(headers)
        response.url, response.request, response.raw = (
            request.url,
            request,
            BytesIO(body.encode()),
        )
        return response

    def close(self):
        pass


cloudpickle.register_pickle_by_value(sys.modules[__name__])
