"""A frozen transformer encoder, loaded from a table of layers and applied in Arrow batches."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from assayer.batches import batch_udf, batch_slices, to_list_array, to_matrix
from assayer.models.saved import MAX_UNITS, LinearUnits, load_layers, softmax
from assayer.runtime import collect_bounded

# Token budget per batch. Sequences of equal length are encoded together.
PIECES_PER_BATCH = 4096


@dataclass(frozen=True)
class Transformer:
    """An encoder with named layers and a mapping from sorted ``token_ids`` to ``piece`` rows.

    The ``piece``, ``position`` and ``input_norm`` layers produce the input embeddings. Block n has
    the prefix ``bn_`` and the layers ``query``, ``key``, ``value``, ``mix``, ``mix_norm``, ``up``,
    ``down`` and ``down_norm``. ``pool`` is applied to the first token's final hidden state.
    """

    layers: dict[str, LinearUnits]
    token_ids: np.ndarray
    token_units: np.ndarray
    heads: int

    @classmethod
    def load(
        cls, weights_df: DataFrame, vocabulary: DataFrame, num_heads: int
    ) -> "Transformer":
        """Load the layers and map each vocabulary ``(word, token_id)`` to its embedding row."""
        layers = load_layers(weights_df)
        tokens_df = vocabulary.filter("token_id is not null").select("token_id", "word")
        ids, words = zip(*sorted(collect_bounded(tokens_df, MAX_UNITS, "pieces")))
        word_index = {word: i for i, word in enumerate(layers["piece"].names)}
        if missing := set(words) - set(word_index):
            raise ValueError(
                f"the transformer has no vector for the piece {min(missing)!r}"
            )
        return cls(
            layers,
            np.array(ids),
            np.array([word_index[word] for word in words]),
            num_heads,
        )

    def _apply(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.layers[name].matrix.T + self.layers[name].biases

    def _normalise(self, name: str, inputs: np.ndarray) -> np.ndarray:
        centred = inputs - inputs.mean(axis=-1, keepdims=True)
        normalised = centred / np.sqrt(inputs.var(axis=-1, keepdims=True) + 1e-12)
        return normalised * self.layers[name].matrix[:, 0] + self.layers[name].biases

    def _attend(self, prefix: str, inputs: np.ndarray) -> np.ndarray:
        multi_head_shape = (*inputs.shape[:2], self.heads, -1)
        query, key, value = (
            self._apply(prefix + name, inputs).reshape(multi_head_shape).swapaxes(1, 2)
            for name in ("query", "key", "value")
        )
        attention = softmax(query @ key.swapaxes(2, 3) / np.sqrt(key.shape[-1]))
        return (attention @ value).swapaxes(1, 2).reshape(inputs.shape)

    def pooled(self, ids: np.ndarray) -> np.ndarray:
        """Compute the pooled output for each row of token ids."""
        x = self.layers["piece"].matrix[
            self.token_units[np.searchsorted(self.token_ids, ids)]
        ]
        x = self._normalise(
            "input_norm", x + self.layers["position"].matrix[: ids.shape[1]]
        )
        num_blocks = sum(
            bool(re.fullmatch(r"b\d+_query", name)) for name in self.layers
        )
        for prefix in (f"b{i + 1}_" for i in range(num_blocks)):
            attention_output = self._apply(prefix + "mix", self._attend(prefix, x))
            x = self._normalise(prefix + "mix_norm", x + attention_output)
            ffn_hidden = np.maximum(self._apply(prefix + "up", x), 0)
            x = self._normalise(
                prefix + "down_norm", x + self._apply(prefix + "down", ffn_hidden)
            )
        return np.tanh(self._apply("pool", x[:, 0]))

    def embedding(self, ids: Column) -> Column:
        """Compute pooled embeddings for a column of unpadded token id arrays."""

        def encode(sequences: pa.Array) -> pa.Array:
            lengths = sequences.value_lengths().to_numpy()
            outputs = np.empty((len(sequences), len(self.layers["pool"].names)))
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                for batch in batch_slices(
                    len(rows), max(PIECES_PER_BATCH // length, 1)
                ):
                    outputs[rows[batch]] = self.pooled(
                        to_matrix(sequences.take(rows[batch]), None)
                    )
            return to_list_array(outputs)

        return batch_udf(encode, "array<double>")(ids)
