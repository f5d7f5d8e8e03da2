"""Tag prediction and dish classification for food photos."""
