"""The ten standard crash analyses, plus strict variants of five of them."""
