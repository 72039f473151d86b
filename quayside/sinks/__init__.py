"""Writers with a chosen file layout, upserts and table maintenance."""
