SELECT term, df, n_docs, idf FROM news_idf
