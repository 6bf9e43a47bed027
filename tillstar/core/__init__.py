"""What every job needs: sessions, the shared work folder, and helpers for frames and arrays."""
