"""Array representation of a SentencePiece vocabulary for lattice search."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
from sentencepiece import sentencepiece_model_pb2 as spec

SPACE_MARKER = "▁"


class PieceModel:
    """A unigram or BPE model with byte fallback, parsed from a serialized ``.model`` file.

    The lattice uses two special ids: ``unknown`` represents any single out-of-vocabulary character,
    and ``edge`` is a zero-length sentinel piece at the start and end of a text.
    """

    def __init__(self, serialized: bytes) -> None:
        proto = spec.ModelProto.FromString(serialized)
        piece_types = spec.ModelProto.SentencePiece
        trainer = proto.trainer_spec
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or not trainer.byte_fallback
        ):
            raise ValueError(
                "Only unigram and BPE models with byte fallback are supported."
            )
        if any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in proto.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )

        vocab = {piece.piece: piece_id for piece_id, piece in enumerate(proto.pieces)}
        ids = {
            piece.piece: vocab[piece.piece]
            for piece in proto.pieces
            if piece.type == piece_types.NORMAL
        }
        self.serialized = serialized
        self.is_bpe = trainer.model_type == trainer.BPE
        self.adds_blank = proto.normalizer_spec.add_dummy_prefix
        self.unknown = trainer.unk_id
        self.edge = len(vocab)
        self.byte_ids = np.array(
            [vocab[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
        self.scores = np.array([*(piece.score for piece in proto.pieces), 0.0])
        self.lengths = np.array(
            [*(len(piece) if piece in ids else 1 for piece in vocab), 0]
        )

        self.surfaces = [
            piece.replace(SPACE_MARKER, " ").encode() if piece in ids else b""
            for piece in vocab
        ]
        self.surfaces[self.unknown] = trainer.unk_surface.encode()
        for byte, piece_id in enumerate(self.byte_ids):
            self.surfaces[piece_id] = bytes([byte])

        self._index_prefixes(ids)
        self._index_neighbours(ids)
        if self.is_bpe:
            self._replay_merges(ids)

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a model file on the driver. The model is shipped to the executors with the job."""
        return cls(Path(path).read_bytes())

    def _index_prefixes(self, ids: dict[str, int]) -> None:
        """Build ``trie``, which keys each node as ``(parent + 1) << 21 | code point``. The root is node -1."""
        prefixes = sorted(
            {piece[: end + 1] for piece in ids for end in range(len(piece))}
        )
        nodes = {prefix: node for node, prefix in enumerate(["", *prefixes])}
        self.trie = pd.Index(
            [nodes[prefix[:-1]] << 21 | ord(prefix[-1]) for prefix in prefixes]
        )
        self.piece_at_node = np.array(
            [ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def _index_neighbours(self, ids: dict[str, int]) -> None:
        """Build the lookup ``joinable[letters[a], letters[b]]``: whether code points ``a, b`` adjoin in any piece."""
        pairs = np.array(
            sorted({(ord(a), ord(b)) for piece in ids for a, b in pairwise(piece)})
        )
        alphabet = np.unique(pairs)
        self.letters = np.zeros(alphabet[-1] + 2, np.uint16)
        self.letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self.joinable = np.zeros((len(alphabet) + 1,) * 2, bool)
        self.joinable[tuple(self.letters[pairs].T)] = True

    def _replay_merges(self, ids: dict[str, int]) -> None:
        """Replay each piece's BPE merges, recording the first symbol, last symbol and next merge score at each step."""
        scores = {
            piece: float(self.scores[piece_id]) for piece, piece_id in ids.items()
        }
        shape = (self.edge + 1, self.lengths.max())
        self.first_symbol, self.last_symbol = np.full(
            shape, self.edge, np.int32
        ), np.full(shape, self.edge, np.int32)
        self.next_merge = np.full(shape, -np.inf, np.float32)
        self.reachable = np.ones(self.edge + 1, bool)
        merges = {}
        for piece, piece_id in ids.items():
            symbols = list(piece)
            for step in range(len(piece)):
                self.first_symbol[piece_id, step], self.last_symbol[piece_id, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                pair_scores = [scores.get(a + b, -np.inf) for a, b in pairwise(symbols)]
                if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                    break
                self.next_merge[piece_id, step], pos = best_score, pair_scores.index(
                    best_score
                )
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self.reachable[piece_id] = len(symbols) == 1
            for cut in range(1, len(piece)):
                if piece[:cut] in ids and piece[cut:] in ids:
                    merges[ids[piece[:cut]] << 32 | ids[piece[cut:]]] = scores[piece]
        # Missing pairs get index -1, which selects the trailing -inf score.
        self.merges, self.merge_scores = pd.Index(list(merges)), np.array(
            [*merges.values(), -np.inf], np.float32
        )
