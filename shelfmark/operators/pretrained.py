"""Encoder and pair scorer backed by pretrained transformers, run with ONNX Runtime on the executors.

A model is a directory containing ``model.onnx`` and ``tokenizer.json``, available at the same path on
every executor, for example through ``spark-submit --archives``. The registry's embeddings are sized for
the sentence encoder all-MiniLM-L6-v2; ms-marco-MiniLM-L-6-v2 is a matching cross-encoder.

Text longer than the model's context window is split into several windows rather than truncated.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np

from shelfmark.operators.encoders import Encoder, make_model_encoder
from shelfmark.operators.rerank import PairScorer, model_scorer

_WINDOWS_PER_CALL = 64


def sentence_encoder(model_dir: str, window: int = 256) -> Encoder:
    """Return an encoder that embeds a text by mean pooling over all its token embeddings."""

    def load_model():
        model = _WindowedModel(model_dir, window)

        def encode(texts: Sequence[str]) -> np.ndarray:
            sums = [0] * len(texts)
            for text_idx, length, token_embeddings in model.read(texts):
                sums[text_idx] += token_embeddings[:length].sum(axis=0)
            return np.stack(sums)

        return encode

    return make_model_encoder(load_model)


def cross_encoder_scorer(model_dir: str, window: int = 512) -> PairScorer:
    """Return a scorer that gives each question-passage pair the maximum logit over its windows."""

    def load_model():
        model = _WindowedModel(model_dir, window)

        def predict(pairs: Sequence[tuple[str, str]]) -> np.ndarray:
            scores = np.full(len(pairs), -np.inf)
            for pair_idx, _, logits in model.read(pairs):
                scores[pair_idx] = max(scores[pair_idx], logits.item())
            return scores

        return predict

    return model_scorer(load_model)


class _WindowedModel:
    def __init__(self, model_dir: str, window: int):
        try:
            import onnxruntime
            from tokenizers import Tokenizer
        except ImportError as error:
            raise ImportError(
                "A pretrained model needs onnxruntime and tokenizers on every executor."
            ) from error

        self._tokenizer = Tokenizer.from_str(
            (Path(model_dir) / "tokenizer.json").read_text("utf-8")
        )
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._window = window
        # Spark runs one task per core, so limit each model to one thread.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(
            Path(model_dir) / "model.onnx", options
        )

    def read(
        self, inputs: Sequence[str | tuple[str, str]]
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Run inference and yield the input index, token count and model output for each window."""
        windows = [
            (input_idx, window)
            for input_idx, texts in enumerate(inputs)
            for window in self._windows(texts)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda entry: len(entry[1]))
        for start in range(0, len(windows), _WINDOWS_PER_CALL):
            input_indices, batch = zip(
                *windows[start : start + _WINDOWS_PER_CALL], strict=True
            )
            lengths = [len(window) for window in batch]
            for window in batch:
                window.pad(max(lengths))
            model_inputs = {
                "input_ids": [window.ids for window in batch],
                "attention_mask": [window.attention_mask for window in batch],
                "token_type_ids": [window.type_ids for window in batch],
            }
            feed = {
                spec.name: np.array(model_inputs[spec.name], np.int64)
                for spec in self._session.get_inputs()
            }
            yield from zip(
                input_indices, lengths, self._session.run(None, feed)[0], strict=True
            )

    def _windows(self, texts: str | tuple[str, str]) -> list:
        is_pair = not isinstance(texts, str)
        max_tokens = self._window - self._tokenizer.num_special_tokens_to_add(is_pair)
        if not is_pair:
            return [
                self._tokenizer.post_process(chunk)
                for chunk in self._pieces(texts, max_tokens)
            ]
        question, passage = texts
        return [
            self._tokenizer.post_process(question_chunk, passage_chunk)
            for question_chunk in self._pieces(question, max_tokens // 2)
            for passage_chunk in self._pieces(passage, max_tokens - len(question_chunk))
        ]

    def _pieces(self, text: str, max_tokens: int) -> list:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(max_tokens)
        return [encoding, *encoding.overflowing]
