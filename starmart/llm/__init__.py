"""Operations that turn a raw text corpus into training data: each module holds one of them."""
