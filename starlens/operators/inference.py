"""Batched model inference of review sentiment on the workers.

A *loader* is a small picklable object whose call builds the model on the
worker and returns ``predict(texts) -> five logits per text``. The model is
built once per Python worker and reused for every batch; texts go to it in
batches of ``batch_size`` through an iterator pandas UDF (Arrow transfer).
A batch that raises is retried text by text, so one bad text costs only its
own row, which then scores the neutral 3.0 with status ``error``. A loader
that fails to build the model fails the job.

Loaders provided:

* ``OnnxSentimentLoader``: an ONNX export of a five-class classifier run by
  onnxruntime, with a ``tokenizers`` tokenizer file.
* ``TransformersSentimentLoader``: a Hugging Face checkpoint run by PyTorch
  (imported lazily; needs those libraries installed).

Both score the whole text, long ones in windows, on the GPU that Spark assigns to
the task, else on one core.
"""

import sys
import types
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions.sentiment import (
    NEUTRAL_SCORE,
    expected_stars,
    prepared_text,
)

# Public five-class (1..5 stars) multilingual review sentiment checkpoint.
DEFAULT_MODEL_NAME = "nlptown/bert-base-multilingual-uncased-sentiment"

# Token limit of the classifier's input.
MAX_TOKENS = 512

# Tokens that go through the classifier at once, padding included.
TOKEN_BUDGET = 8192

# Worker-side code of this module travels with the UDF (pickled by value),
# so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REGISTRY_NAME = "starlens_worker_models"


def _worker_model(loader):
    """The loader's model, built once per Python worker process.

    The cache lives in a process-wide registry module, which outlives the
    per-task copy of this code that arrives with each task.
    """
    registry = sys.modules.get(_REGISTRY_NAME)
    if registry is None:
        registry = types.ModuleType(_REGISTRY_NAME)
        registry.models = {}
        sys.modules[_REGISTRY_NAME] = registry
    key = loader.cache_key()
    model = registry.models.get(key)
    if model is None:
        model = loader()
        registry.models[key] = model
    return model


def predict_batches(texts: pd.Series, predict, batch_size: int) -> pd.Series:
    """Logits for every non-NULL text, batch by batch; NULL where inference failed."""
    out = [None] * len(texts)
    todo = [i for i, t in enumerate(texts) if t is not None and not pd.isna(t)]
    for start in range(0, len(todo), batch_size):
        chunk = todo[start:start + batch_size]
        try:
            results = predict([texts.iloc[i] for i in chunk])
            for i, logits in zip(chunk, results, strict=True):
                out[i] = [float(x) for x in logits]
        except Exception:
            for i in chunk:
                try:
                    out[i] = [float(x) for x in predict([texts.iloc[i]])[0]]
                except Exception:
                    out[i] = None
    return pd.Series(out, dtype=object)


def logits_udf(loader, batch_size: int = 64):
    """Iterator pandas UDF: prepared texts -> array<double> logits (NULL on failure)."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def predict_logits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        predict = _worker_model(loader)
        for texts in batches:
            yield predict_batches(texts, predict, batch_size)

    return predict_logits


def model_sentiment(clean: DataFrame, loader, batch_size: int = 64,
                    max_chars: int | None = None, output: str = "sentiment_score",
                    status_output: str = None, partitions: int = None) -> DataFrame:
    """Clean rows plus model sentiment in [1, 5]; every row kept.

    Empty texts score 3.0 without inference (status ``empty``); failed
    inferences score 3.0 with status ``error``. ``max_chars`` cuts texts to that
    many characters first. ``partitions`` spreads the
    rows over that many tasks first, for inputs stored in few large files.
    """
    rows = clean.repartition(partitions) if partitions else clean
    text = prepared_text("review_body", max_chars)
    with_logits = rows.withColumn("_logits", logits_udf(loader, batch_size)(text))
    stars = expected_stars("_logits")
    cols = {output: F.when(text.isNull(), F.lit(NEUTRAL_SCORE))
            .otherwise(F.coalesce(stars, F.lit(NEUTRAL_SCORE)))}
    if status_output:
        cols[status_output] = (F.when(text.isNull(), F.lit("empty"))
                               .when(stars.isNull(), F.lit("error"))
                               .otherwise(F.lit("scored")))
    return with_logits.withColumns(cols).drop("_logits")


def _gpu() -> int | None:
    """The GPU that Spark assigned to this task, if any."""
    task = TaskContext.get()
    gpu = task.resources().get("gpu") if task else None
    return int(gpu.addresses[0]) if gpu else None


def mean_of_windows(logits: np.ndarray, owner: list[int], weight: list[int], texts: int) -> list[list[float]]:
    """One set of logits for each text: the mean over its windows, weighted by their tokens."""
    weight = np.maximum(np.array(weight, float), 1)
    total = np.zeros((texts, logits.shape[1]))
    np.add.at(total, owner, logits * weight[:, None])
    return (total / np.bincount(owner, weight, texts)[:, None]).tolist()


def length_batches(lengths: list[int], budget: int) -> list[list[int]]:
    """Places of texts of like length, at most ``budget`` tokens a batch once padded to its longest text.

    A text longer than that is a batch of its own.
    """
    batches, widest = [[]], 0
    for place in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        if batches[-1] and widest * (len(batches[-1]) + 1) > budget:
            batches.append([])
        if not batches[-1]:
            widest = lengths[place]
        batches[-1].append(place)
    return batches if lengths else []


def _onnx_classifier(model, tokenizer, max_tokens: int, whole_text: bool, token_budget: int):
    """``predict(texts)`` for an ONNX model (a path or its bytes) and a ``tokenizers`` tokenizer.

    Texts longer than ``max_tokens`` are scored window by window, or by their first
    window only. Windows of like length go through the model together.
    """
    import onnxruntime as ort

    options = ort.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    gpu = _gpu()
    providers = ["CPUExecutionProvider"]
    if gpu is not None:
        providers.insert(0, ("CUDAExecutionProvider", {"device_id": gpu}))
    session = ort.InferenceSession(model, options, providers=providers)
    tokenizer.enable_truncation(max_length=max_tokens)
    pad_id = (tokenizer.padding or {}).get("pad_id", 0)
    tokenizer.no_padding()
    inputs = {"input_ids": "ids", "attention_mask": "attention_mask", "token_type_ids": "type_ids"}
    wanted = [i.name for i in session.get_inputs()]

    def predict(texts):
        windows = [(k, w) for k, e in enumerate(tokenizer.encode_batch(list(texts)))
                   for w in ((e, *e.overflowing) if whole_text else (e,))]
        sizes = [len(w.ids) for _, w in windows]
        logits = [None] * len(windows)
        for batch in length_batches(sizes, token_budget):
            for place in batch:
                windows[place][1].pad(sizes[batch[0]], pad_id=pad_id)
            feeds = {name: np.array([getattr(windows[p][1], inputs[name]) for p in batch], np.int64) for name in wanted}
            for place, row in zip(batch, session.run(None, feeds)[0]):
                logits[place] = row
        return mean_of_windows(np.array(logits), [k for k, _ in windows], sizes, len(texts))

    return predict


@dataclass(frozen=True)
class OnnxSentimentLoader:
    """Five-class classifier exported to ONNX plus its ``tokenizer.json``.

    Texts longer than ``max_tokens`` are scored window by window. Each worker
    uses one thread, since Spark runs one worker for each core, or its task's GPU.
    ``token_budget`` bounds the padded tokens that the model gets at once.
    """

    model_path: str
    tokenizer_path: str
    max_tokens: int = MAX_TOKENS
    token_budget: int = TOKEN_BUDGET

    def cache_key(self):
        return ("onnx", self.model_path, self.tokenizer_path, self.max_tokens, self.token_budget, _gpu())

    def __call__(self):
        from tokenizers import Tokenizer

        return _onnx_classifier(self.model_path, Tokenizer.from_file(self.tokenizer_path), self.max_tokens, True,
                                self.token_budget)


@dataclass(frozen=True)
class SuppliedNetwork:
    """A five-class ONNX network and its tokenizer as the bytes of their files, sent along with the job.

    Workers then need no file of their own. Of longer texts the first ``max_tokens`` count.
    """

    model: bytes
    tokenizer: bytes
    max_tokens: int = MAX_TOKENS
    token_budget: int = TOKEN_BUDGET

    def cache_key(self):
        digest = sha256(self.model + self.tokenizer).hexdigest()
        return ("supplied", digest, self.max_tokens, self.token_budget, _gpu())

    def __call__(self):
        from tokenizers import Tokenizer

        return _onnx_classifier(self.model, Tokenizer.from_str(self.tokenizer.decode()), self.max_tokens, False,
                                self.token_budget)


@dataclass(frozen=True)
class TransformersSentimentLoader:
    """A Hugging Face text-classification checkpoint run by PyTorch, long texts in windows."""

    model_name: str = DEFAULT_MODEL_NAME
    max_tokens: int = MAX_TOKENS

    def cache_key(self):
        return ("transformers", self.model_name, self.max_tokens, _gpu())

    def __call__(self):
        import torch
        from transformers import AutoModelForSequenceClassification, AutoTokenizer

        gpu = _gpu()
        device = "cpu" if gpu is None else f"cuda:{gpu}"
        if gpu is None:
            torch.set_num_threads(1)
        tokenizer = AutoTokenizer.from_pretrained(self.model_name)
        classifier = AutoModelForSequenceClassification.from_pretrained(self.model_name).to(device).eval()

        @torch.inference_mode()
        def predict(texts):
            windows = tokenizer(list(texts), truncation=True, max_length=self.max_tokens, padding=True,
                                return_overflowing_tokens=True, return_tensors="pt")
            owner = windows.pop("overflow_to_sample_mapping").tolist()
            logits = classifier(**windows.to(device)).logits.float().cpu().numpy()
            return mean_of_windows(logits, owner, windows["attention_mask"].sum(1).tolist(), len(texts))

        return predict
