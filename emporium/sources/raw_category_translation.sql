SELECT * FROM category_translation
